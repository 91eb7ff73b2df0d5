SELECT 'cst_lastname' AS column_name, cst_lastname AS value FROM crm_cust_info
WHERE rtrim(cst_lastname, ' ') != trim(cst_lastname, ' ')
UNION ALL
SELECT 'cst_firstname', cst_firstname FROM crm_cust_info WHERE rtrim(cst_firstname, ' ') != trim(cst_firstname, ' ')
UNION ALL
SELECT 'prd_nm', prd_nm FROM crm_prd_info WHERE rtrim(prd_nm, ' ') != trim(prd_nm, ' ')
UNION ALL
SELECT 'sls_ord_num', sls_ord_num FROM crm_sales_details WHERE rtrim(sls_ord_num, ' ') != trim(sls_ord_num, ' ')
