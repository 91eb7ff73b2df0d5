SELECT * FROM gold_dim_customers ORDER BY customer_key LIMIT 3
