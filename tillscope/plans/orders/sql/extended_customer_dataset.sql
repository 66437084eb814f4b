-- uses: customer_features, horizon_people, order_gaps, last_order_profile, purchase_time_profile
-- uses: fulfilment_profile, spend_profile, product_profile, location_profile
SELECT
    f.* EXCLUDE (first_order_date, last_order_date),
    recency_days, customer_lifetime_days, customer_age_days, avg_days_between_orders,
    last_order_profile.* EXCLUDE (customer_unique_id, last_order_id),
    purchase_time_profile.* EXCLUDE (customer_unique_id),
    fulfilment_profile.* EXCLUDE (customer_unique_id, order_count),
    spend_profile.* EXCLUDE (customer_unique_id),
    product_profile.* EXCLUDE (customer_unique_id),
    location_profile.* EXCLUDE (customer_unique_id),
    target, cutoff_date
FROM customer_features f
JOIN horizon_people USING (customer_unique_id)
JOIN order_gaps USING (customer_unique_id)
JOIN last_order_profile USING (customer_unique_id)
JOIN purchase_time_profile USING (customer_unique_id)
JOIN fulfilment_profile USING (customer_unique_id)
JOIN spend_profile USING (customer_unique_id)
JOIN product_profile USING (customer_unique_id)
JOIN location_profile USING (customer_unique_id)
WHERE prediction_days = 90
