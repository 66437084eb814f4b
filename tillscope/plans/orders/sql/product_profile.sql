-- uses: person_history, product_lines
WITH baskets AS (
    SELECT
        order_id, avg(name_length) AS name_length, avg(description_length) AS description_length,
        avg(volume) AS volume, list_distinct(list(product_category_name)) AS categories
    FROM product_lines GROUP BY order_id
)
SELECT
    customer_unique_id,
    avg(name_length) AS avg_product_name_length,
    avg(description_length) AS avg_product_description_length,
    avg(volume) AS avg_product_volume,
    avg(len(categories)) AS avg_distinct_categories,
    len(list_distinct(flatten(list(categories)))) AS unique_product_categories
FROM person_history LEFT JOIN baskets USING (order_id)
GROUP BY customer_unique_id
