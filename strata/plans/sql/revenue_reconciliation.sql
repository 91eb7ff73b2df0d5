, delivered AS (
    SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS month, r.n, r.amount, s.repaired
    FROM (SELECT sls_order_dt, sum(sls_sales) AS repaired FROM silver_crm_sales_details GROUP BY ALL) AS s
    JOIN (SELECT CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS day,
                 count(*) AS n, sum(sls_sales) AS amount
          FROM crm_sales_details GROUP BY ALL) AS r ON r.day IS NOT DISTINCT FROM s.sls_order_dt
), source AS (
    SELECT month, CAST(sum(n) AS BIGINT) AS n, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
           CAST(coalesce(sum(repaired), 0) AS BIGINT) AS repaired
    FROM delivered GROUP BY month
), fact AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n, CAST(coalesce(sum(sales), 0) AS BIGINT) AS amount
    FROM gold_fact_sales GROUP BY ALL
)
SELECT s.month AS order_month, s.n AS source_lines, s.amount AS source_sales, s.repaired - s.amount AS repair_change,
       f.n - s.n AS repeated_lines, f.amount - s.repaired AS repeated_sales, f.n AS fact_lines, f.amount AS fact_sales
FROM source AS s
JOIN fact AS f ON f.month IS NOT DISTINCT FROM s.month
