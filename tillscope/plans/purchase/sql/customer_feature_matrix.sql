-- uses: dataset_cells, horizon_statistics
WITH applied AS (
    SELECT account, feature, is_numeric,
           (coalesce(number, fill_number) - mean_value) / scale_value AS scaled,
           coalesce(category, fill_text) AS filled
    FROM dataset_cells later
    JOIN horizon_statistics learned ON feature = column_name
    WHERE later.horizon = 90 AND learned.horizon = 365
)
SELECT account AS customer_id, 'num__' || feature AS feature, scaled AS feature_value
FROM applied WHERE is_numeric
UNION ALL
SELECT account, 'cat__' || feature || '_' || filled, 1
FROM applied
SEMI JOIN dataset_cells ON horizon = 365 AND column_name = feature AND category = filled
