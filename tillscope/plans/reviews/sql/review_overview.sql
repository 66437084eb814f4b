-- uses: prepare_reviews
SELECT
    count(*) AS row_count,
    avg(word_count) AS avg_word_count,
    quantile_cont(word_count, 0.5) AS median_word_count,
    avg(label) AS positive_ratio,
    avg(1 - label) AS negative_ratio
FROM prepare_reviews
