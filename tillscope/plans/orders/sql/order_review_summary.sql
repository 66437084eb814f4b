SELECT
    order_id, avg(review_score) AS review_score_mean,
    min(review_score) AS review_score_min, max(review_score) AS review_score_max
FROM order_reviews GROUP BY order_id
