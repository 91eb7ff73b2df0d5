SELECT DISTINCT
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) ELSE sls_price END AS INTEGER)
           AS sls_price
FROM crm_sales_details
WHERE (CAST(sls_quantity AS BIGINT) * sls_price IS NOT NULL AND CAST(sls_quantity AS BIGINT) * sls_price != sls_sales)
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
