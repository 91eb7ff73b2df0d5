SELECT cst_id, CAST(count(*) AS BIGINT) AS duplicate_id_nulls
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
