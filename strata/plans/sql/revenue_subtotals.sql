SELECT CASE grouping(p.category, p.subcategory, p.product_number)
            WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       p.category, p.subcategory, p.product_number,
       CAST(sum(f.sales) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders
FROM gold_fact_sales AS f
LEFT JOIN gold_dim_products AS p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.category, p.subcategory, p.product_number)
