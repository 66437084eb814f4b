-- uses: customer_features, horizon_features
SELECT
    now.*,
    CASE WHEN earlier.order_count IS NULL THEN 'inserted'
         WHEN earlier.order_count < now.order_count THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM customer_features now
LEFT JOIN horizon_features earlier
    ON earlier.customer_unique_id = now.customer_unique_id AND earlier.prediction_days = 365
