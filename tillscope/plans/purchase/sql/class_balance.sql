-- uses: prepare_reviews, customer_dataset
WITH classes AS (
    SELECT 'reviews' AS dataset, label AS class_label, count(*) AS row_count
    FROM prepare_reviews GROUP BY label
    UNION ALL
    SELECT 'customers', target, count(*) FROM customer_dataset GROUP BY target
)
SELECT
    *,
    row_count / sum(row_count) OVER whole AS class_share,
    sum(row_count) OVER whole / (count(*) OVER whole * row_count) AS balanced_weight
FROM classes WINDOW whole AS (PARTITION BY dataset)
