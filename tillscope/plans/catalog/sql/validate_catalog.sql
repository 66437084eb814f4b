-- uses: catalog_line_problems, catalog_shop_load, known_categories
SELECT check_name, count(line_no) AS observed, count(line_no) = 0 AS passed
FROM unnest(['missing_code', 'missing_name', 'missing_description', 'missing_image', 'bad_price',
             'no_known_category']) checks(check_name)
LEFT JOIN catalog_line_problems ON problem = check_name
GROUP BY check_name
UNION ALL
SELECT 'enough_products', count(*), count(*) >= 20 FROM catalog_shop_load
UNION ALL
SELECT 'enough_categories', count(*), count(*) >= 3 FROM known_categories
