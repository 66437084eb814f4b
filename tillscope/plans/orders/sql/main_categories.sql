-- uses: product_lines
-- The category on most lines of each order.
SELECT order_id, product_category_name AS main_category
FROM product_lines WHERE product_category_name IS NOT NULL
GROUP BY order_id, product_category_name
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1
