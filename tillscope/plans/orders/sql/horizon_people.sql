-- uses: horizon_orders
-- Timing and label of each earlier buyer, for every horizon.
WITH people AS (
    SELECT
        prediction_days, cutoff_date, customer_unique_id,
        count(*) FILTER (period = 'history') AS order_count,
        count(*) FILTER (period = 'future') AS future_orders,
        min(purchased_at) FILTER (period = 'history') AS first_order,
        max(purchased_at) FILTER (period = 'history') AS last_order,
        max(last_order) OVER (PARTITION BY prediction_days) AS latest_of_anyone
    FROM horizon_orders GROUP BY prediction_days, cutoff_date, customer_unique_id
)
SELECT
    prediction_days, cutoff_date, customer_unique_id, order_count, future_orders,
    floor(epoch(latest_of_anyone - last_order) / 86400)::BIGINT AS recency_days,
    floor(epoch(last_order - first_order) / 86400)::BIGINT AS customer_lifetime_days,
    floor(epoch(cutoff_date::TIMESTAMP - first_order) / 86400)::BIGINT AS customer_age_days,
    order_count / (customer_lifetime_days + 1) AS purchase_frequency,
    (future_orders > 0)::INT AS target
FROM people WHERE customer_unique_id IS NOT NULL AND order_count > 0
