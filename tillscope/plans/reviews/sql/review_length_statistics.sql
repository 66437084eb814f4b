-- uses: prepare_reviews
WITH lengths AS (
    SELECT column_name, if(column_name = 'word_count', word_count, char_count)::DOUBLE AS size
    FROM unnest(['word_count', 'char_count']) names(column_name) LEFT JOIN prepare_reviews ON true
)
SELECT
    column_name, count(size) AS value_count, avg(size) AS mean_value,
    stddev_samp(size) AS std_value, min(size) AS min_value,
    quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
    quantile_cont(size, 0.75) AS p75, max(size) AS max_value
FROM lengths GROUP BY column_name
