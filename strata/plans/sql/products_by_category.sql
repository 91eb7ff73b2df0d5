SELECT category, CAST(count(product_key) AS BIGINT) AS total_products
FROM gold_dim_products GROUP BY category ORDER BY total_products DESC
