SELECT * FROM crm_sales_details WHERE CAST(sls_quantity AS BIGINT) * sls_price != sls_sales
