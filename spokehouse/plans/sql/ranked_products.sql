SELECT * FROM (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
           CAST(row_number() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST, p.product_name NULLS FIRST) AS INTEGER) AS rank_products
    FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.product_name) ranked
WHERE rank_products <= 5 ORDER BY rank_products
