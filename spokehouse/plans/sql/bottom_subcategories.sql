SELECT p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.subcategory ORDER BY total_revenue NULLS FIRST, p.subcategory NULLS FIRST LIMIT 5
