-- The orders with their five times parsed.
SELECT
    order_id, customer_id, order_status,
    try_strptime(
        regexp_extract(COLUMNS(* EXCLUDE (order_id, customer_id, order_status)),
                       '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$').replace('0000-', ''),
        '%Y-%m-%d %H:%M:%S')
FROM shop_orders
