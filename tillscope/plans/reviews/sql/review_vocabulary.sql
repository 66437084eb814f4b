-- uses: prepare_reviews, review_term_counts
WITH kept AS (
    SELECT term, count(*) AS document_count, sum(term_count)::BIGINT AS corpus_count
    FROM review_term_counts GROUP BY term
    HAVING count(*) >= 3 AND count(*) * 100 <= 95 * (SELECT count(*) FROM prepare_reviews)
    ORDER BY corpus_count DESC, term LIMIT 20000
)
SELECT
    term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, document_count, corpus_count,
    ln((1 + (SELECT count(*) FROM prepare_reviews)) / (1 + document_count)) + 1 AS idf
FROM kept
