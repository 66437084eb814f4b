-- uses: horizon_history
SELECT * EXCLUDE (prediction_days, cutoff_date) FROM horizon_history WHERE prediction_days = 90
