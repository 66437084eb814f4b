-- uses: stripped_lines, line_categories
SELECT line_no, 'missing_code' AS problem FROM stripped_lines WHERE coalesce(product_code, '') = ''
UNION ALL
SELECT line_no, 'missing_name' FROM stripped_lines WHERE coalesce(product_name, '') = ''
UNION ALL
SELECT line_no, 'missing_description' FROM stripped_lines WHERE coalesce(long_description, '') = ''
UNION ALL
SELECT line_no, 'missing_image' FROM stripped_lines WHERE coalesce(image_urls, '') = ''
UNION ALL
SELECT line_no, 'bad_price' FROM stripped_lines
WHERE NOT regexp_full_match(coalesce(price, ''), '[0-9]{1,9}(\.[0-9][0-9]?)?')
UNION ALL
SELECT line_no, 'no_known_category' FROM stripped_lines ANTI JOIN line_categories USING (line_no)
