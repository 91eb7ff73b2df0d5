SELECT 'check_null_keys' AS check_name,
       CAST((SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS BIGINT) AS violations
UNION ALL SELECT 'check_duplicate_customers', CAST(count(*) AS BIGINT) FROM (
    SELECT cst_id FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)
UNION ALL SELECT 'check_duplicate_products', CAST(count(*) AS BIGINT) FROM (
    SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL)
UNION ALL SELECT 'check_untrimmed', CAST(
    (SELECT count(*) FROM crm_cust_info WHERE rtrim(cst_lastname, ' ') != trim(cst_lastname, ' '))
  + (SELECT count(*) FROM crm_cust_info WHERE rtrim(cst_firstname, ' ') != trim(cst_firstname, ' '))
  + (SELECT count(*) FROM crm_prd_info WHERE rtrim(prd_nm, ' ') != trim(prd_nm, ' '))
  + (SELECT count(*) FROM crm_sales_details WHERE rtrim(sls_ord_num, ' ') != trim(sls_ord_num, ' ')) AS BIGINT)
UNION ALL SELECT 'check_invalid_cost', CAST(count(*) AS BIGINT) FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
UNION ALL SELECT 'check_inverted_ranges', CAST(count(*) AS BIGINT) FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL SELECT 'check_orphan_sales', CAST(count(*) AS BIGINT) FROM crm_sales_details
    WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_crm_cust_info)
UNION ALL SELECT 'check_nonpositive_dates', CAST(count(*) AS BIGINT) FROM crm_sales_details WHERE sls_order_dt <= 0
UNION ALL SELECT 'check_malformed_dates', CAST(
    (SELECT count(*) FROM crm_sales_details WHERE length(CAST(sls_order_dt AS VARCHAR)) < 8 OR sls_order_dt > 20500101)
  + (SELECT count(*) FROM crm_sales_details WHERE length(CAST(sls_ship_dt AS VARCHAR)) < 8 OR sls_ship_dt > 20500101)
  + (SELECT count(*) FROM crm_sales_details WHERE length(CAST(sls_due_dt AS VARCHAR)) < 8 OR sls_due_dt > 20500101)
  AS BIGINT)
UNION ALL SELECT 'check_date_sequence', CAST(count(*) AS BIGINT) FROM crm_sales_details
    WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
UNION ALL SELECT 'check_amount_mismatch', CAST(count(*) AS BIGINT) FROM crm_sales_details
    WHERE CAST(sls_quantity AS BIGINT) * sls_price != sls_sales
UNION ALL SELECT 'check_birthdates', CAST(count(*) AS BIGINT) FROM erp_cust_az12
    WHERE bdate < DATE '1924-01-01' OR CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'check_customer_fanout', CAST(count(*) AS BIGINT) FROM (
    SELECT cst_id FROM customer_join GROUP BY cst_id HAVING count(*) > 1)
UNION ALL SELECT 'check_product_fanout', CAST(count(*) AS BIGINT) FROM (
    SELECT prd_key FROM current_products GROUP BY prd_key HAVING count(*) > 1)
UNION ALL SELECT 'check_uncategorised_products', CAST(count(*) AS BIGINT) FROM silver_crm_prd_info AS p
    WHERE prd_end_dt IS NULL AND NOT EXISTS (
        SELECT 1 FROM erp_px_cat_g1v2 AS x WHERE upper(rtrim(x.id, ' ')) = upper(rtrim(p.prd_cat_id, ' ')))
