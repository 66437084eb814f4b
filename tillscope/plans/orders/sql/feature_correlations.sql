-- uses: dataset_cells
WITH chosen AS (
    SELECT account, column_name, number FROM dataset_cells
    WHERE horizon = 90 AND column_name IN (
        'order_count', 'total_spent', 'avg_order_value', 'recency_days', 'purchase_frequency',
        'target')
)
SELECT
    a.column_name AS column_a, b.column_name AS column_b,
    count(a.number + b.number) AS pair_count,
    nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM chosen a JOIN chosen b USING (account)
GROUP BY column_a, column_b
