WITH stripped AS (
    SELECT regexp_replace(COLUMNS(*), '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
    FROM catalog_categories
)
SELECT category_name, count(*) FILTER (displayed = '1') > 0 AS is_displayed
FROM stripped WHERE category_name <> '' GROUP BY category_name
