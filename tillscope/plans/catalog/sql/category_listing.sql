-- uses: catalog_shop_load, line_categories
SELECT category_name, product_code, product_name, price, image_url
FROM catalog_shop_load JOIN line_categories USING (line_no)
WHERE is_active AND is_displayed
