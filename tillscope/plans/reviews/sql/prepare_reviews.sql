WITH tidied AS (
    SELECT
        review_id,
        lower(regexp_replace(
            sentiment, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'
        )) AS sentiment,
        lower(review)
            .regexp_replace('<.*?>', ' ', 'g')
            .regexp_replace('(http|www\.)[^\pZ\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g')
            .regexp_replace('[[:punct:]]', '', 'g')
            .regexp_replace('\p{Nd}', ' ', 'g')
            .regexp_extract_all('[^\pZ\x09-\x0d\x1c-\x1f\x85]+') AS words
    FROM labelled_reviews
)
SELECT
    review_id,
    sentiment,
    (sentiment IN ('positive', 'pos', '1'))::INT AS label,
    array_to_string(words, ' ') AS clean_text,
    length(array_to_string(words, ' '))::INT AS char_count,
    len(words)::INT AS word_count
FROM tidied
WHERE sentiment IN ('positive', 'pos', '1', 'negative', 'neg', '0') AND len(words) > 0
