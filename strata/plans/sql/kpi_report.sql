SELECT 'Total Sales' AS measure_name, CAST(sum(sales) AS BIGINT) AS measure_value FROM gold_fact_sales
UNION ALL
SELECT 'Average_Sales', CAST(trunc(CAST(sum(sales) AS DOUBLE) / nullif(count(sales), 0)) AS BIGINT)
FROM gold_fact_sales
UNION ALL
SELECT 'Total_Quantities', CAST(sum(quantity) AS BIGINT) FROM gold_fact_sales
UNION ALL
SELECT 'Total_Products', CAST(count(product_key) AS BIGINT) FROM gold_dim_products
UNION ALL
SELECT 'Total_Customers', CAST(count(customer_key) AS BIGINT) FROM gold_dim_customers
UNION ALL
SELECT 'Total_Customer2', CAST(count(customer_key) AS BIGINT) FROM gold_fact_sales
