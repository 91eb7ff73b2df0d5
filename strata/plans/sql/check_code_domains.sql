SELECT DISTINCT 'cst_gender' AS column_name, cst_gender AS value FROM crm_cust_info
UNION ALL
SELECT DISTINCT 'prd_line', prd_line FROM crm_prd_info
UNION ALL
SELECT DISTINCT 'gen', gen FROM erp_cust_az12
UNION ALL
SELECT DISTINCT 'cntry', cntry FROM erp_loc_a101
