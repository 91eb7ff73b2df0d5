SELECT dp.product_line, dp.category, CAST(sum(f.sales) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM gold_fact_sales AS f
LEFT JOIN gold_dim_products AS dp ON f.product_key = dp.product_key
GROUP BY dp.product_line, dp.category
ORDER BY total_sales DESC NULLS LAST
