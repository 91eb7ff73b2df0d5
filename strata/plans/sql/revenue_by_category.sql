SELECT dp.category, CAST(sum(f.sales) AS BIGINT) AS total_per_category
FROM gold_fact_sales AS f
LEFT JOIN gold_dim_products AS dp ON f.product_key = dp.product_key
GROUP BY dp.category
ORDER BY total_per_category DESC NULLS LAST
