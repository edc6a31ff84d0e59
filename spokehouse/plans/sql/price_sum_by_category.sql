SELECT p.category, CAST(sum(f.price) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY total_revenue NULLS FIRST, p.category NULLS FIRST
