SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country
ORDER BY total_sales DESC NULLS LAST, c.country NULLS FIRST
