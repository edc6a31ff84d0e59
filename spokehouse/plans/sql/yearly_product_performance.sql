SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above avg'
            WHEN current_sales - avg_sales < 0 THEN 'below avg' ELSE 'SAME' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No change' END AS py_change
FROM (SELECT order_year, product_name, current_sales,
             CAST(sum(current_sales) OVER (PARTITION BY product_name) // count(current_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
             lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
      FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
                   CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
            FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
            WHERE f.order_date IS NOT NULL
            GROUP BY 1, 2) y) t
ORDER BY product_name NULLS FIRST, order_year
