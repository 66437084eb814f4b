-- uses: horizon_orders, order_item_summary, order_payment_summary, order_review_summary
-- The enriched history orders of every horizon.
SELECT
    prediction_days, cutoff_date, order_id, customer_unique_id, order_status, purchased_at,
    i.* EXCLUDE (order_id), p.* EXCLUDE (order_id), review_score_mean,
    floor(epoch(order_delivered_customer_date - purchased_at) / 86400)::BIGINT AS delivery_days,
    floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::BIGINT
        AS estimated_delay_days
FROM horizon_orders
LEFT JOIN order_item_summary i USING (order_id)
LEFT JOIN order_payment_summary p USING (order_id)
LEFT JOIN order_review_summary USING (order_id)
WHERE period = 'history'
