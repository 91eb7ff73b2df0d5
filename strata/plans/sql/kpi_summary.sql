SELECT CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(trunc(CAST(sum(sales) AS DOUBLE) / nullif(count(sales), 0)) AS BIGINT) AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       (SELECT CAST(count(product_name) AS BIGINT) FROM gold_dim_products) AS total_products,
       (SELECT CAST(count(*) AS BIGINT) FROM gold_dim_customers) AS total_customers,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_placeorder_customers
FROM gold_fact_sales
