-- uses: stripped_lines, line_categories, catalog_line_problems
WITH joined AS (
    SELECT line_no, string_agg(category_name, ',' ORDER BY category_name) AS categories
    FROM line_categories GROUP BY line_no
)
SELECT
    s.product_code, line_no, s.product_name,
    coalesce(s.active = '1', false) AS is_active,
    joined.categories,
    try_cast(s.price AS DECIMAL(11, 2)) AS price,
    raw.long_description,
    'http://localhost:8081/product-images/' || string_split(raw.image_urls, '/')[-1] AS image_url
FROM stripped_lines s
JOIN catalog_products raw USING (line_no)
JOIN joined USING (line_no)
WHERE line_no NOT IN (SELECT line_no FROM catalog_line_problems)
QUALIFY line_no = max(line_no) OVER (PARTITION BY s.product_code)
