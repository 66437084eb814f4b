-- uses: horizon_datasets
-- The modelling tables with one row per account and column, the value kept as text.
WITH as_text AS (
    SELECT prediction_days AS horizon, customer_id AS account, COLUMNS(*)::VARCHAR
    FROM horizon_datasets WHERE prediction_days IN (90, 365)
), types AS (
    UNPIVOT (SELECT lower(typeof(any_value(COLUMNS(*)))) FROM horizon_datasets)
    ON COLUMNS(*) INTO NAME column_name VALUE sql_type
)
SELECT
    horizon, account, column_name, sql_type,
    sql_type NOT IN ('varchar', 'date') AS is_numeric,
    cell,
    CASE WHEN is_numeric THEN try_cast(cell AS DOUBLE) END AS number,
    CASE WHEN NOT is_numeric THEN cell END AS category,
    count(cell) OVER (PARTITION BY horizon, column_name, cell) AS same_value
FROM (SELECT * FROM as_text
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (horizon, account)))))
JOIN types USING (column_name)
