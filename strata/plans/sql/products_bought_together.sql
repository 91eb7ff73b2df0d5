, baskets AS (
    SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM silver_crm_sales_details
    WHERE sls_ord_num IS NOT NULL
      AND upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_crm_prd_info WHERE prd_key IS NOT NULL)
),
counts AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together, ca.orders AS orders_a, cb.orders AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT ord) FROM baskets) / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.ord = b.ord AND a.product < b.product
JOIN counts AS ca ON ca.product = a.product
JOIN counts AS cb ON cb.product = b.product
GROUP BY a.product, b.product, ca.orders, cb.orders
