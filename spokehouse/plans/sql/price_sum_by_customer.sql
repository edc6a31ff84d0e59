SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.price) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_key
