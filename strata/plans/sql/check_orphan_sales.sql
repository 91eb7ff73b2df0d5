SELECT * FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_crm_cust_info)
ORDER BY sls_ord_num ASC NULLS FIRST, sls_prd_key ASC NULLS FIRST, sls_cust_id ASC NULLS FIRST,
         sls_order_dt ASC NULLS FIRST, sls_ship_dt ASC NULLS FIRST, sls_due_dt ASC NULLS FIRST,
         sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
LIMIT 1000
