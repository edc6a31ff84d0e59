SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(dense_rank() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name ORDER BY sales_rank, p.product_name NULLS FIRST
