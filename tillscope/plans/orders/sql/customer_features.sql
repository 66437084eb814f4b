-- uses: horizon_features
SELECT * EXCLUDE (prediction_days) FROM horizon_features WHERE prediction_days = 90
