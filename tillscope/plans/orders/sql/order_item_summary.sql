-- uses: product_lines, main_categories
SELECT
    order_id,
    count(order_item_id) AS item_count,
    coalesce(sum(price), 0) AS price_sum,
    coalesce(sum(freight_value), 0) AS freight_sum,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers,
    coalesce(any_value(main_category), 'unknown') AS product_category_mode,
    avg(weight) AS product_weight_mean,
    avg(photos) AS product_photos_mean
FROM product_lines LEFT JOIN main_categories USING (order_id)
GROUP BY order_id
