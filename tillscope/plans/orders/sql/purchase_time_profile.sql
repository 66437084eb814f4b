-- uses: person_history
SELECT
    customer_unique_id,
    avg(hour(purchased_at)) AS avg_purchase_hour,
    avg(isodow(purchased_at) - 1) AS avg_purchase_dayofweek,
    avg(month(purchased_at)) AS avg_purchase_month,
    count(*) FILTER (dayname(purchased_at) IN ('Saturday', 'Sunday')) / count(*)
        AS weekend_purchase_ratio
FROM person_history GROUP BY customer_unique_id
