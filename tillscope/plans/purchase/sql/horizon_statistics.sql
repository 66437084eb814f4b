-- uses: dataset_cells
-- The preprocessing statistics of the modelling table of each horizon.
WITH fills AS (
    SELECT
        horizon, column_name, is_numeric,
        quantile_cont(number, 0.5) AS fill_number,
        first(category ORDER BY same_value DESC, category) AS fill_text,
        nullif(count(DISTINCT category), 0) AS category_count
    FROM dataset_cells
    WHERE column_name NOT IN ('customer_id', 'target', 'cutoff_date', 'prediction_days')
    GROUP BY horizon, column_name, is_numeric HAVING count(cell) > 0
)
SELECT
    horizon,
    column_name AS feature,
    if(is_numeric, 'numeric', 'categorical') AS feature_role,
    fill_number,
    avg(coalesce(number, fill_number)) AS mean_value,
    if(min(number) = max(number), 1, stddev_pop(coalesce(number, fill_number))) AS scale_value,
    fill_text,
    category_count
FROM fills JOIN dataset_cells USING (horizon, column_name, is_numeric)
GROUP BY horizon, column_name, is_numeric, fill_number, fill_text, category_count
