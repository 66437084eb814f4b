-- uses: catalog_shop_load
WITH comments AS (
    SELECT
        comment_id, reviewer, review,
        regexp_replace(COLUMNS(['product_name', 'rating', 'review_status']),
                       '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
    FROM catalog_reviews
)
SELECT product_code, comment_id, reviewer,
       list_position(['1', '2', '3', '4', '5'], rating) AS rating, review
FROM comments JOIN catalog_shop_load USING (product_name)
WHERE review_status = 'Approved'
