-- uses: horizon_statistics
SELECT * EXCLUDE (horizon) FROM horizon_statistics WHERE horizon = 90
