-- uses: dataset_cells
SELECT
    column_name,
    count(cell) AS value_count,
    nullif(count(DISTINCT category), 0) AS distinct_count,
    first(category ORDER BY same_value DESC, category) AS top_value,
    max(same_value) FILTER (category IS NOT NULL) AS top_count,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM dataset_cells WHERE horizon = 90 GROUP BY column_name
