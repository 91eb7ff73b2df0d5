, versions AS (
    SELECT *, row_number() OVER (
               PARTITION BY cst_id, cst_create_date
               ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                        cst_marital_status ASC NULLS FIRST, cst_gender ASC NULLS FIRST) AS place
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
)
SELECT cst_id AS customer_id, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST) - INTERVAL 1 DAY AS DATE) AS valid_to,
       cst_key AS customer_number, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender
FROM versions
WHERE place = 1
