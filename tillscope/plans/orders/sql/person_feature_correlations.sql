-- uses: extended_customer_dataset
WITH chosen AS (
    SELECT customer_unique_id, column_name, number
    FROM extended_customer_dataset
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        order_count, avg_order_value, total_spent, recency_days, customer_lifetime_days,
        avg_review_score, target))
)
SELECT
    a.column_name AS column_a, b.column_name AS column_b,
    count(a.number + b.number) AS pair_count,
    nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM chosen a JOIN chosen b USING (customer_unique_id)
GROUP BY column_a, column_b
