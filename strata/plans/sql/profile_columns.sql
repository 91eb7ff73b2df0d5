SELECT 'cst_id' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_id IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_key' AS column_name, 2 AS ordinal_position, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_key IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_firstname' AS column_name, 3 AS ordinal_position, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_firstname IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_lastname' AS column_name, 4 AS ordinal_position, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_lastname IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_marital_status' AS column_name, 5 AS ordinal_position, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_marital_status IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_gender' AS column_name, 6 AS ordinal_position, 'string' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_gender IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
UNION ALL
SELECT 'cst_create_date' AS column_name, 7 AS ordinal_position, 'date' AS data_type, 'YES' AS is_nullable, CAST(count(*) FILTER (WHERE cst_create_date IS NULL) AS BIGINT) AS null_count FROM crm_cust_info
