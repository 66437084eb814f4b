-- uses: horizon_history
-- The per-person features of every horizon.
WITH counted AS (
    SELECT
        *,
        count(order_status) OVER (
            PARTITION BY prediction_days, customer_unique_id, order_status) AS same_status,
        count(product_category_mode) OVER (
            PARTITION BY prediction_days, customer_unique_id, product_category_mode) AS same_category
    FROM horizon_history WHERE customer_unique_id IS NOT NULL
)
SELECT
    prediction_days,
    customer_unique_id,
    count(*) AS order_count,
    coalesce(sum(payment_value_sum), 0) AS total_spent,
    avg(payment_value_sum) AS avg_order_value,
    coalesce(sum(item_count), 0)::BIGINT AS total_items,
    avg(item_count) AS avg_items_per_order,
    coalesce(sum(unique_products), 0)::BIGINT AS total_products,
    avg(freight_sum) AS avg_freight,
    avg(review_score_mean) AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days,
    avg(estimated_delay_days) AS avg_delay_days,
    coalesce(first(order_status ORDER BY same_status DESC, order_status), 'unknown')
        AS last_order_status,
    coalesce(first(product_category_mode ORDER BY same_category DESC, product_category_mode),
             'unknown') AS favorite_category,
    avg(payment_installments_mean) AS avg_payment_installments,
    avg(payment_types_nunique) AS avg_payment_type_count,
    avg(unique_sellers) AS avg_sellers,
    avg(product_weight_mean) AS avg_product_weight,
    avg(product_photos_mean) AS avg_product_photos,
    min(purchased_at) AS first_order_date,
    max(purchased_at) AS last_order_date
FROM counted GROUP BY prediction_days, customer_unique_id
