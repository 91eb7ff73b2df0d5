SELECT cid AS old_cid, replace(cid, '-', '') AS cid, cntry AS old_cntry,
       CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE cntry END AS cntry
FROM erp_loc_a101
