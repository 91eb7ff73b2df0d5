SELECT dc.customer_key,
       coalesce(dc.first_name, '') || ' ' || coalesce(dc.last_name, '') AS full_name,
       CAST(sum(f.sales) AS BIGINT) AS totalrevenue_per_customer
FROM gold_fact_sales AS f
LEFT JOIN gold_dim_customers AS dc ON f.customer_key = dc.customer_key
GROUP BY 1, 2
ORDER BY totalrevenue_per_customer DESC NULLS LAST
