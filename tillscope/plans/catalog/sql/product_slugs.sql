-- uses: catalog_shop_load
SELECT
    product_code,
    translate(lower(product_name), ' ėūšžąčęį', '_euszacei') AS slug,
    count(*) OVER (PARTITION BY slug) AS sharing_count
FROM catalog_shop_load
