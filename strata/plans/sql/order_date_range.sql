SELECT min(order_date) AS earliest_date, max(order_date) AS latest_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS years_gap
FROM gold_fact_sales
