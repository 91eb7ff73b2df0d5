SELECT * FROM erp_loc_a101
