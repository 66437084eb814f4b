-- uses: timed_orders
SELECT
    t.* EXCLUDE (customer_id, order_status),
    len(list_filter([
        o.order_purchase_timestamp <> '' AND t.order_purchase_timestamp IS NULL,
        o.order_approved_at <> '' AND t.order_approved_at IS NULL,
        o.order_delivered_carrier_date <> '' AND t.order_delivered_carrier_date IS NULL,
        o.order_delivered_customer_date <> '' AND t.order_delivered_customer_date IS NULL,
        o.order_estimated_delivery_date <> '' AND t.order_estimated_delivery_date IS NULL
    ], lambda failed: failed))::INT AS unparsed_count
FROM timed_orders t JOIN shop_orders o USING (order_id)
