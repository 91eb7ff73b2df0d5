SELECT category,
       CAST(trunc(CAST(sum(product_cost) AS DOUBLE) / nullif(count(product_cost), 0)) AS BIGINT)
           AS averagecost_per_category
FROM gold_dim_products GROUP BY category ORDER BY averagecost_per_category DESC NULLS LAST
