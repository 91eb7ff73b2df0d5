SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid,
       CASE WHEN CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00' THEN NULL ELSE bdate END AS bdate,
       gen
FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR CAST(bdate AS TIMESTAMP) > TIMESTAMP '2025-01-01 00:00:00'
