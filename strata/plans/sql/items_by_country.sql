SELECT dc.country, CAST(sum(f.quantity) AS BIGINT) AS totalitems_per_country
FROM gold_fact_sales AS f
LEFT JOIN gold_dim_customers AS dc ON f.customer_key = dc.customer_key
GROUP BY dc.country
ORDER BY totalitems_per_country DESC NULLS LAST
