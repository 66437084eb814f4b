-- uses: person_history, main_categories
WITH main_payments AS (
    SELECT order_id, payment_type FROM order_payments WHERE payment_type IS NOT NULL
    GROUP BY order_id, payment_type
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) = 1
)
SELECT
    customer_unique_id,
    order_id AS last_order_id,
    payment_type AS last_payment_type,
    main_category AS last_main_product_category,
    month(purchased_at)::INT AS last_purchase_month,
    (isodow(purchased_at) - 1)::INT AS last_purchase_dayofweek,
    hour(purchased_at)::INT AS last_purchase_hour
FROM person_history
LEFT JOIN main_payments USING (order_id)
LEFT JOIN main_categories USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY purchased_at DESC, order_id DESC) = 1
