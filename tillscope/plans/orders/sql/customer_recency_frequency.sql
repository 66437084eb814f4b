-- uses: horizon_people
SELECT customer_unique_id, order_count, recency_days, customer_lifetime_days, customer_age_days,
       purchase_frequency
FROM horizon_people WHERE prediction_days = 90
