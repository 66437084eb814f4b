SELECT
    line_no,
    regexp_replace(
        COLUMNS(* EXCLUDE (line_no)), '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
FROM catalog_products
