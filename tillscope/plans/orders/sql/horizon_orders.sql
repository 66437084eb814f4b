-- uses: timed_orders
-- Every order with its account, once for each of the usual horizons.
WITH dated AS (
    SELECT *, order_purchase_timestamp AS purchased_at,
           (SELECT max(order_purchase_timestamp)::DATE FROM timed_orders) AS last_date,
           unnest([1, 30, 90, 365, 730]) AS prediction_days
    FROM timed_orders LEFT JOIN shop_customers USING (customer_id)
)
SELECT
    *,
    last_date - prediction_days AS cutoff_date,
    CASE WHEN purchased_at < cutoff_date THEN 'history'
         WHEN purchased_at < last_date THEN 'future'
         ELSE 'unused' END AS period
FROM dated
