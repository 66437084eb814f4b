-- uses: person_history
WITH gaps AS (
    SELECT customer_unique_id,
           purchased_at - lag(purchased_at) OVER (
               PARTITION BY customer_unique_id ORDER BY purchased_at) AS gap
    FROM person_history
)
SELECT customer_unique_id, count(*) AS order_count,
       avg(floor(epoch(gap) / 86400)) AS avg_days_between_orders
FROM gaps GROUP BY customer_unique_id
