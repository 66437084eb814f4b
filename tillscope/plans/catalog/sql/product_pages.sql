-- uses: catalog_shop_load, approved_reviews
SELECT
    product_code, product_name, long_description, price, categories, image_url,
    count(comment_id) AS review_count, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM catalog_shop_load LEFT JOIN approved_reviews USING (product_code)
WHERE is_active
GROUP BY ALL
