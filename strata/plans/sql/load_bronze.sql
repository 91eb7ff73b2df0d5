SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'success' AS status FROM erp_px_cat_g1v2
UNION ALL
SELECT 'bronze', 'batch', CAST((SELECT count(*) FROM crm_cust_info) + (SELECT count(*) FROM crm_prd_info) + (SELECT count(*) FROM crm_sales_details) + (SELECT count(*) FROM erp_cust_az12) + (SELECT count(*) FROM erp_loc_a101) + (SELECT count(*) FROM erp_px_cat_g1v2) AS BIGINT), 'success'
