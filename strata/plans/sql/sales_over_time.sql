SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM gold_fact_sales
GROUP BY 1
ORDER BY order_month ASC NULLS FIRST
