SELECT CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS nulls FROM crm_cust_info
