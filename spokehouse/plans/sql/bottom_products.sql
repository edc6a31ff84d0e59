SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name ORDER BY total_revenue NULLS FIRST, p.product_name NULLS FIRST LIMIT 5
