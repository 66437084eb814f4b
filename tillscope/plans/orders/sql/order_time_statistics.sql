-- uses: timed_orders
WITH times AS (
    SELECT column_name, epoch(moment)::BIGINT AS second
    FROM timed_orders
    UNPIVOT INCLUDE NULLS (moment FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date))
), in_seconds AS (
    SELECT
        column_name, count(second) AS value_count,
        sum(second) / count(second) AS mean_time, min(second) AS min_time,
        quantile_cont(second, 0.25) AS p25, quantile_cont(second, 0.5) AS p50,
        quantile_cont(second, 0.75) AS p75, max(second) AS max_time
    FROM times GROUP BY column_name
)
SELECT
    column_name, value_count,
    make_timestamp(floor(COLUMNS(* EXCLUDE (column_name, value_count)))::BIGINT * 1000000)
FROM in_seconds
