-- uses: customer_dataset
SELECT
    (SELECT count(*) FROM shop_customers) AS customers_rows,
    (SELECT count(*) FROM shop_orders) AS orders_rows,
    (SELECT count(*) FROM order_items) AS items_rows,
    (SELECT count(*) FROM shop_products) AS products_rows,
    (SELECT count(*) FROM order_payments) AS payments_rows,
    (SELECT count(*) FROM order_reviews) AS reviews_rows,
    count(*) AS modeling_rows,
    27 AS modeling_columns,
    avg(target) AS target_positive_rate
FROM customer_dataset
