SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST,
                                     prd_id ASC NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
