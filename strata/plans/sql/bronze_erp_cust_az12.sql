SELECT * FROM erp_cust_az12
