SELECT customer_key, full_name, totalorder_per_customer, ranking FROM (
    SELECT dc.customer_key,
           coalesce(dc.first_name, '') || ' ' || coalesce(dc.last_name, '') AS full_name,
           CAST(count(DISTINCT f.order_number) AS BIGINT) AS totalorder_per_customer,
           sum(f.sales) AS revenue,
           CAST(rank() OVER (ORDER BY sum(f.sales) ASC NULLS FIRST) AS BIGINT) AS ranking
    FROM gold_fact_sales AS f
    LEFT JOIN gold_dim_customers AS dc ON f.customer_key = dc.customer_key
    GROUP BY 1, 2
) AS ranked
WHERE totalorder_per_customer = 1
ORDER BY revenue ASC NULLS FIRST, customer_key ASC NULLS FIRST
LIMIT 3
