SELECT 'dim_customers' AS object_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_dim_customers
UNION ALL
SELECT 'dim_products' AS object_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_dim_products
UNION ALL
SELECT 'fact_sales' AS object_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_fact_sales
