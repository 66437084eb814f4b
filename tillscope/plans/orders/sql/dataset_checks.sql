-- uses: horizon_orders, horizon_people
WITH accounts AS (
    SELECT prediction_days, target FROM horizon_people JOIN shop_customers USING (customer_unique_id)
), sizes AS (
    SELECT
        days AS prediction_days,
        (SELECT max(cutoff_date) FROM horizon_orders WHERE prediction_days = days) AS cutoff_date,
        (SELECT count(*) FROM horizon_orders WHERE prediction_days = days AND period = 'history')
            AS history_orders,
        (SELECT count(*) FROM horizon_orders WHERE prediction_days = days AND period = 'future')
            AS future_orders,
        (SELECT count(*) FROM accounts WHERE prediction_days = days) AS dataset_rows,
        (SELECT count(*) FROM accounts WHERE prediction_days = days AND target = 1) AS positive_rows
    FROM unnest([1, 30, 90, 365, 730]) horizons(days)
)
SELECT
    *,
    CASE WHEN cutoff_date IS NULL THEN 'no_valid_dates'
         WHEN history_orders = 0 THEN 'empty_history'
         WHEN positive_rows = 0 OR positive_rows = dataset_rows THEN 'one_class'
         ELSE 'ok' END AS verdict
FROM sizes
