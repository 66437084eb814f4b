-- uses: customer_dataset
SELECT * FROM customer_dataset ORDER BY customer_id LIMIT 20
