SELECT prd_id, CAST(count(*) AS BIGINT) AS duplicates
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
