-- The orders' ratings with their two times parsed.
SELECT
    order_id, review_score,
    try_strptime(
        regexp_extract(COLUMNS(* EXCLUDE (order_id, review_score)),
                       '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$').replace('0000-', ''),
        '%Y-%m-%d %H:%M:%S')
FROM order_reviews
