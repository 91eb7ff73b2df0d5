, lines AS (
    SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product_number, s.sls_sales AS sales,
           CAST(s.sls_quantity AS BIGINT) * (
               SELECT v.prd_cost
               FROM silver_crm_prd_info AS v
               WHERE upper(rtrim(v.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
                 AND s.sls_order_dt IS NOT NULL AND (v.prd_start_dt IS NULL OR v.prd_start_dt <= s.sls_order_dt)
               ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_cost DESC
               LIMIT 1
           ) AS cost
    FROM silver_crm_sales_details AS s
)
SELECT product_number, CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(cost) AS BIGINT) AS total_cost,
       CAST(sum(sales - cost) AS BIGINT) AS total_profit, count(*) - count(cost) AS uncosted_lines
FROM lines
GROUP BY product_number
