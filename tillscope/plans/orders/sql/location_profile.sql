-- uses: person_history
WITH counted AS (
    SELECT
        *,
        count(customer_city) OVER (PARTITION BY customer_unique_id, customer_city) AS same_city,
        count(customer_state) OVER (PARTITION BY customer_unique_id, customer_state) AS same_state
    FROM person_history
)
SELECT
    customer_unique_id,
    count(DISTINCT customer_zip_code_prefix) AS unique_zip_prefixes,
    count(DISTINCT customer_state) AS unique_states,
    coalesce(first(customer_city ORDER BY same_city DESC, customer_city), 'unknown')
        AS customer_city,
    coalesce(first(customer_state ORDER BY same_state DESC, customer_state), 'unknown')
        AS customer_state
FROM counted GROUP BY customer_unique_id
