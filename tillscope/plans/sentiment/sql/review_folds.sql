-- uses: prepare_reviews
SELECT
    review_id, label,
    row_number() OVER in_class - 1 AS class_position,
    (ntile(3) OVER in_class - 1)::INT AS fold
FROM prepare_reviews WINDOW in_class AS (PARTITION BY label ORDER BY review_id)
