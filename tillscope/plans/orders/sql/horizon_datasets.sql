-- uses: horizon_features, horizon_people
-- The per-account modelling table of every horizon.
SELECT
    c.* EXCLUDE (customer_unique_id),
    f.* EXCLUDE (prediction_days, customer_unique_id, first_order_date, last_order_date),
    recency_days, customer_lifetime_days, purchase_frequency, target, cutoff_date, prediction_days
FROM horizon_features f
JOIN horizon_people USING (prediction_days, customer_unique_id)
JOIN shop_customers c USING (customer_unique_id)
