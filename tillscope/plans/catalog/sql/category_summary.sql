-- uses: catalog_shop_load, line_categories, known_categories
SELECT
    category_name,
    count(line_no) AS product_count,
    list(product_name ORDER BY line_no)[1] AS first_example,
    list(product_name ORDER BY line_no)[2] AS second_example
FROM known_categories
LEFT JOIN (catalog_shop_load JOIN line_categories USING (line_no)) USING (category_name)
GROUP BY category_name
