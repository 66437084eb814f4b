-- uses: order_snapshot
SELECT
    customer_unique_id,
    count(*) AS order_count,
    min(purchased_at) AS first_order_date,
    max(purchased_at) AS last_order_date,
    floor(epoch(last_order_date - first_order_date) / 86400)::BIGINT AS customer_lifetime_days,
    order_count / (customer_lifetime_days + 1) AS purchase_frequency
FROM order_snapshot
WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL
GROUP BY customer_unique_id
