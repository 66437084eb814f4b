-- uses: prepare_reviews, escalation_keywords
SELECT
    keyword,
    count(review_id) AS review_count,
    count(*) FILTER (label = 0) AS negative_count,
    count(*) FILTER (label = 1) AS positive_count
FROM escalation_keywords LEFT JOIN prepare_reviews ON contains(clean_text, keyword)
GROUP BY keyword
