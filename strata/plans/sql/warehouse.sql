-- Expected-result statement of the warehouse layers for DuckDB, over views named
-- after the six source extracts.  Each report file holds the final SELECT
-- that follows these definitions.
WITH
silver_crm_cust_info AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
               AS cst_marital_status,
           CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gender,
           cst_create_date,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gender ASC NULLS FIRST
        ) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) AS ranked
    WHERE rn = 1
),
silver_crm_prd_info AS (
    SELECT prd_id,
           replace(substring(prd_key, 1, 5), '-', '_') AS prd_cat_id,
           substring(prd_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
                WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           prd_start_dt,
           CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST,
                                         prd_id ASC NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM crm_prd_info
),
silver_crm_sales_details AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                     THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
           sls_quantity,
           CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                     THEN trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) ELSE sls_price END AS INTEGER)
               AS sls_price,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM crm_sales_details
),
silver_erp_cust_az12 AS (
    SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00' THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
),
silver_erp_loc_a101 AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
                WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                ELSE trim(cntry, ' ') END AS cntry,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
silver_erp_px_cat_g1v2 AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
),
customer_join AS (
    SELECT c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gender,
           c.cst_create_date, a.bdate, a.gen, l.cntry,
           CASE WHEN c.cst_gender != 'n/a' THEN c.cst_gender ELSE coalesce(a.gen, 'n/a') END AS new_gender
    FROM silver_crm_cust_info AS c
    LEFT JOIN silver_erp_cust_az12 AS a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
    LEFT JOIN silver_erp_loc_a101 AS l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
gold_dim_customers AS (
    SELECT CAST(row_number() OVER (
               ORDER BY cst_id ASC NULLS FIRST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                        cst_lastname ASC NULLS FIRST, cntry ASC NULLS FIRST, new_gender ASC NULLS FIRST,
                        cst_marital_status ASC NULLS FIRST, bdate ASC NULLS FIRST, cst_create_date ASC NULLS FIRST
           ) AS BIGINT) AS customer_key,
           cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
           cst_lastname AS last_name, cntry AS country, new_gender AS gender,
           cst_marital_status AS marital_status, bdate AS birthday_date, cst_create_date AS customer_creation_date
    FROM customer_join
),
current_products AS (
    SELECT p.*, x.cat, x.subcat, x.maintenance
    FROM silver_crm_prd_info AS p
    LEFT JOIN silver_erp_px_cat_g1v2 AS x ON upper(rtrim(p.prd_cat_id, ' ')) = upper(rtrim(x.id, ' '))
    WHERE p.prd_end_dt IS NULL
),
gold_dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY prd_start_dt ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                        prd_nm ASC NULLS FIRST, prd_cat_id ASC NULLS FIRST, cat ASC NULLS FIRST,
                        subcat ASC NULLS FIRST, prd_line ASC NULLS FIRST, maintenance ASC NULLS FIRST,
                        prd_cost ASC NULLS FIRST
           ) AS BIGINT) AS product_key,
           prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
           prd_cat_id AS product_category_id, cat AS category, subcat AS subcategory,
           prd_line AS product_line, maintenance, prd_cost AS product_cost, prd_start_dt AS product_start_date
    FROM current_products
),
gold_fact_sales AS (
    SELECT s.sls_ord_num AS order_number, dc.customer_key, dp.product_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales, s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_crm_sales_details AS s
    LEFT JOIN gold_dim_customers AS dc ON s.sls_cust_id = dc.customer_id
    LEFT JOIN gold_dim_products AS dp ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(dp.product_number, ' '))
)
