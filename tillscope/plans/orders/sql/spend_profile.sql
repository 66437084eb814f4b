-- uses: person_history, enriched_orders, customer_features
WITH largest AS (
    SELECT customer_unique_id, max(payment_value_sum) AS max_order_value
    FROM enriched_orders GROUP BY customer_unique_id
), paid AS (
    SELECT customer_unique_id, max(payment_installments) AS max_installments,
           count(DISTINCT payment_type) AS payment_types_used
    FROM person_history LEFT JOIN order_payments USING (order_id) GROUP BY customer_unique_id
), rated AS (
    SELECT customer_unique_id, min(review_score) AS min_review_score,
           max(review_score) AS max_review_score
    FROM person_history LEFT JOIN order_reviews USING (order_id) GROUP BY customer_unique_id
)
SELECT
    customer_unique_id, max_order_value, max_installments, payment_types_used,
    total_spent / nullif(total_items, 0) AS avg_order_value_per_item,
    min_review_score, max_review_score
FROM customer_features
JOIN largest USING (customer_unique_id)
JOIN paid USING (customer_unique_id)
JOIN rated USING (customer_unique_id)
