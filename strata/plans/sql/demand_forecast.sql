, units AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(date_trunc('month', sls_order_dt) AS DATE) AS sold_month,
           CAST(sum(coalesce(sls_quantity, 0)) AS BIGINT) AS units
    FROM silver_crm_sales_details
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt < DATE '2025-01-01'
    GROUP BY ALL
), quarters AS (
    SELECT product_number, min(sold_month) AS first_month, start
    FROM units, (VALUES (DATE '2024-10-01'), (DATE '2025-01-01')) AS q(start)
    GROUP BY product_number, start
    HAVING min(sold_month) < start
), history AS (
    SELECT q.product_number, q.start, coalesce(u.units, 0) AS units
    FROM quarters AS q
    JOIN (SELECT CAST(unnest(generate_series(DATE '1900-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS sold_month) AS m
      ON m.sold_month >= greatest(q.first_month, q.start - INTERVAL 24 MONTH) AND m.sold_month < q.start
    LEFT JOIN units AS u ON u.product_number = q.product_number AND u.sold_month = m.sold_month
), expected AS (
    SELECT product_number, start, CAST(greatest(median(units), 0) AS DOUBLE) AS forecast_units
    FROM history
    GROUP BY product_number, start
)
SELECT e.product_number, CAST(e.start + to_months(n.later) AS DATE) AS sales_month, e.forecast_units,
       CASE WHEN e.start < DATE '2025-01-01' THEN coalesce(u.units, 0) END AS actual_units
FROM expected AS e
CROSS JOIN (VALUES (0), (1), (2)) AS n(later)
LEFT JOIN units AS u ON u.product_number = e.product_number AND u.sold_month = CAST(e.start + to_months(n.later) AS DATE)
