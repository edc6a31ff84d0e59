SELECT category, order_month, current_sales, previous_sales,
       current_sales - previous_sales AS diff_previous,
       CASE WHEN current_sales - previous_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_sales < 0 THEN 'Decrease' ELSE 'No change' END AS change
FROM (SELECT category, order_month, current_sales,
             lag(current_sales) OVER (PARTITION BY category ORDER BY order_month) AS previous_sales
      FROM (SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
                   CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
            FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
            WHERE f.order_date IS NOT NULL
            GROUP BY 1, 2) m) t
ORDER BY category NULLS FIRST, order_month
