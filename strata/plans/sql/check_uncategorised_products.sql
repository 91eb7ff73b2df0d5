SELECT prd_id, prd_cat_id, prd_key FROM silver_crm_prd_info AS p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 AS x WHERE upper(rtrim(x.id, ' ')) = upper(rtrim(p.prd_cat_id, ' ')))
