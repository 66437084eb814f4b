-- uses: prepare_reviews
WITH tokens AS (
    SELECT review_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT review_id, regexp_extract_all(clean_text, '[\pL\pN]{2,}') AS found
          FROM prepare_reviews)
), kept AS (
    SELECT review_id, token, lead(token) OVER (PARTITION BY review_id ORDER BY place) AS next_token
    FROM tokens
    WHERE NOT list_contains(string_split(
        'a about after again an and are as at be but by for from had has have in is it its my '
        || 'never not of on or so than that the they this to very was we when with would', ' '),
        token)
)
SELECT review_id, token AS term, 1 AS term_words, count(*) AS term_count
FROM kept GROUP BY review_id, token
UNION ALL
SELECT review_id, token || ' ' || next_token, 2, count(*)
FROM kept WHERE next_token IS NOT NULL GROUP BY review_id, token, next_token
