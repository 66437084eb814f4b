-- uses: order_payment_summary, order_review_summary
SELECT order_id, order_status, order_payment_summary.* EXCLUDE (order_id), review_score_mean
FROM shop_orders
LEFT JOIN order_payment_summary USING (order_id)
LEFT JOIN order_review_summary USING (order_id)
