-- uses: horizon_people
SELECT prediction_days, customer_unique_id, cutoff_date, future_orders, target
FROM horizon_people WHERE prediction_days IN (90, 365)
