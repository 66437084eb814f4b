-- uses: prepare_reviews
WITH extent AS (
    SELECT if(min(word_count) = max(word_count), 0.5, 0) AS margin,
           min(word_count) - margin AS low, max(word_count) + margin AS high
    FROM prepare_reviews HAVING count(*) > 0
), bins AS (
    SELECT bin_no::INT AS bin_no,
           low + bin_no * (high - low) * 0.025 AS lower_edge,
           low + (bin_no + 1) * (high - low) * 0.025 AS upper_edge
    FROM (SELECT *, unnest(range(40)) AS bin_no FROM extent)
)
SELECT bin_no, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
       count(word_count) AS review_count
FROM bins
LEFT JOIN prepare_reviews
    ON word_count >= bins.lower_edge AND (word_count < bins.upper_edge OR bin_no = 39)
GROUP BY ALL
