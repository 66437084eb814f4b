-- uses: horizon_orders
-- The orders before the 90-day cutoff whose person is known.
SELECT * FROM horizon_orders
WHERE prediction_days = 90 AND period = 'history' AND customer_unique_id IS NOT NULL
