SELECT 'bronze' AS table_schema, 'crm_cust_info' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS table_schema, 'crm_prd_info' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS table_schema, 'crm_sales_details' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS table_schema, 'erp_cust_az12' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS table_schema, 'erp_loc_a101' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS table_schema, 'erp_px_cat_g1v2' AS table_name, 'BASE TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM erp_px_cat_g1v2
UNION ALL
SELECT 'silver', 'crm_cust_info', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_crm_cust_info
UNION ALL
SELECT 'silver', 'crm_prd_info', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_crm_prd_info
UNION ALL
SELECT 'silver', 'crm_sales_details', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_crm_sales_details
UNION ALL
SELECT 'silver', 'erp_cust_az12', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_erp_cust_az12
UNION ALL
SELECT 'silver', 'erp_loc_a101', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_erp_loc_a101
UNION ALL
SELECT 'silver', 'erp_px_cat_g1v2', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM silver_erp_px_cat_g1v2
UNION ALL
SELECT 'gold', 'dim_customers', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM gold_dim_customers
UNION ALL
SELECT 'gold', 'dim_products', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM gold_dim_products
UNION ALL
SELECT 'gold', 'fact_sales', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM gold_fact_sales
