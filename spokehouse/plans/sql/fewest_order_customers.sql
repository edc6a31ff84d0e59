SELECT c.customer_key, c.first_name, c.last_name, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders NULLS FIRST, c.customer_key NULLS FIRST LIMIT 3
