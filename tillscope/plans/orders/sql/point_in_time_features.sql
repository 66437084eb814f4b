-- uses: person_history, enriched_orders, timed_reviews
WITH per_order AS (
    SELECT
        order_id,
        any_value(order_delivered_customer_date < cutoff_date) AS arrived,
        avg(review_score) FILTER (review_answer_timestamp < cutoff_date) AS known_score,
        count(r.order_id) - count(*) FILTER (review_answer_timestamp < cutoff_date) AS hidden
    FROM person_history LEFT JOIN timed_reviews r USING (order_id)
    GROUP BY order_id
)
SELECT
    customer_unique_id,
    avg(known_score) AS avg_review_score,
    avg(delivery_days) FILTER (arrived) AS avg_delivery_days,
    avg(estimated_delay_days) FILTER (arrived) AS avg_delay_days,
    count(*) FILTER (NOT arrived) AS hidden_deliveries,
    sum(hidden)::BIGINT AS hidden_reviews
FROM per_order JOIN enriched_orders USING (order_id)
GROUP BY customer_unique_id
