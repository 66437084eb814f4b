-- Order lines with their product's attributes, NaN read as null.
SELECT
    order_id, order_item_id, product_id, seller_id, product_category_name,
    if(isnan(price), NULL, price) AS price,
    if(isnan(freight_value), NULL, freight_value) AS freight_value,
    if(isnan(product_weight_g), NULL, product_weight_g) AS weight,
    if(isnan(product_photos_qty), NULL, product_photos_qty) AS photos,
    if(isnan(product_name_length), NULL, product_name_length) AS name_length,
    if(isnan(product_description_length), NULL, product_description_length) AS description_length,
    product_length_cm * product_height_cm * product_width_cm AS cubic_cm,
    if(isnan(cubic_cm), NULL, cubic_cm) AS volume
FROM order_items LEFT JOIN shop_products USING (product_id)
