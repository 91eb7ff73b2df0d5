SELECT DISTINCT country FROM gold_dim_customers
