-- uses: person_history
SELECT
    customer_unique_id,
    count(*) AS order_count,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders,
    delivered_orders / order_count AS delivered_ratio,
    avg(epoch(order_approved_at - purchased_at) / 3600) AS avg_approval_delay_hours
FROM person_history GROUP BY customer_unique_id
