SELECT * FROM (
    SELECT dp.product_key, dp.product_name, CAST(sum(f.sales) AS BIGINT) AS totalrevenue_per_product,
           CAST(rank() OVER (ORDER BY sum(f.sales) ASC NULLS FIRST) AS BIGINT) AS "Ranking"
    FROM gold_fact_sales AS f
    LEFT JOIN gold_dim_products AS dp ON f.product_key = dp.product_key
    GROUP BY dp.product_key, dp.product_name
) AS ranked
WHERE "Ranking" <= 5
