-- uses: horizon_orders
SELECT order_id, customer_unique_id, purchased_at, cutoff_date, period
FROM horizon_orders WHERE prediction_days = 90
