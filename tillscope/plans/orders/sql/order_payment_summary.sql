SELECT
    order_id,
    coalesce(sum(if(isnan(payment_value), NULL, payment_value)), 0) AS payment_value_sum,
    avg(payment_installments) AS payment_installments_mean,
    max(payment_sequential) AS payment_sequential_max,
    count(DISTINCT payment_type) AS payment_types_nunique
FROM order_payments GROUP BY order_id
