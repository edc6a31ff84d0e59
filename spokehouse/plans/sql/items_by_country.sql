SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country ORDER BY sold_items DESC NULLS LAST, c.country NULLS FIRST
