, active AS (
    SELECT DISTINCT sls_cust_id AS customer, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month
    FROM silver_crm_sales_details
    WHERE sls_order_dt <= DATE '2025-01-01' AND sls_cust_id IN (SELECT cst_id FROM silver_crm_cust_info)
),
cohorts AS (SELECT customer, min(month) AS cohort_month FROM active GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (customer) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
