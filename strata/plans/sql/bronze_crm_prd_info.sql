SELECT * FROM crm_prd_info
