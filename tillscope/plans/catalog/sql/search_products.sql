-- uses: catalog_shop_load, line_categories
SELECT 1 AS search_no, product_code, product_name, price FROM catalog_shop_load
WHERE is_active AND contains(lower(product_name), 'pewter')
UNION ALL
SELECT 2, product_code, product_name, price
FROM catalog_shop_load JOIN line_categories USING (line_no)
WHERE is_active AND contains(lower(product_name), 'žėrut') AND category_name = 'Anklets'
UNION ALL
SELECT 3, product_code, product_name, price FROM catalog_shop_load
WHERE is_active AND contains(lower(product_name), 'ed c') AND price BETWEEN 20 AND 60
