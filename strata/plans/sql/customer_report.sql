, per_customer AS (
    SELECT customer_key,
           CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
           CAST(sum(sales) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(count(DISTINCT product_key) AS BIGINT) AS total_products,
           min(order_date) FILTER (WHERE order_date <= DATE '2025-01-01') AS first_order,
           max(order_date) FILTER (WHERE order_date <= DATE '2025-01-01') AS last_order_date
    FROM gold_fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
), shaped AS (
    SELECT p.*, c.customer_number, c.first_name, c.last_name, c.birthday_date,
           CAST((year(p.last_order_date) * 12 + month(p.last_order_date))
                - (year(p.first_order) * 12 + month(p.first_order)) AS INTEGER) AS lifespan_months
    FROM per_customer AS p
    LEFT JOIN gold_dim_customers AS c ON p.customer_key = c.customer_key
)
SELECT customer_key, customer_number,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
       CAST(2025 - year(birthday_date)
            - CASE WHEN month(birthday_date) * 100 + day(birthday_date) > 101 THEN 1 ELSE 0 END AS INTEGER) AS age,
       CASE WHEN coalesce(lifespan_months >= 12, false) AND coalesce(total_sales > 5000, false) THEN 'VIP'
            WHEN coalesce(lifespan_months >= 12, false) THEN 'Regular'
            ELSE 'New' END AS segment,
       total_orders, total_sales, total_quantity, total_products, last_order_date, lifespan_months,
       CAST((2025 * 12 + 1) - (year(last_order_date) * 12 + month(last_order_date)) AS INTEGER) AS recency_months,
       CAST(trunc(CAST(total_sales AS DOUBLE) / nullif(total_orders, 0)) AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN lifespan_months = 0 THEN total_sales
                 ELSE trunc(CAST(total_sales AS DOUBLE) / nullif(lifespan_months, 0)) END AS BIGINT)
           AS avg_monthly_spend
FROM shaped
