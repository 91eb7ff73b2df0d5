SELECT cst_id, CAST(count(*) AS BIGINT) AS duplicates FROM customer_join GROUP BY cst_id HAVING count(*) > 1
