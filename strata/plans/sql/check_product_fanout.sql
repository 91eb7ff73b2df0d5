SELECT prd_key, CAST(count(*) AS BIGINT) AS duplicates FROM current_products GROUP BY prd_key HAVING count(*) > 1
