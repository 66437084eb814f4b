-- uses: known_categories
-- The distinct known categories that each product line names.
SELECT DISTINCT line_no, category_name, is_displayed
FROM (SELECT line_no, unnest(string_split(categories, ',')) AS entry FROM catalog_products)
JOIN known_categories
    ON category_name = regexp_replace(entry, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
