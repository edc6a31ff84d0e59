SELECT order_month, current_sales, previous_sales,
       current_sales - previous_sales AS diff_previous,
       CASE WHEN current_sales - previous_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_sales < 0 THEN 'Decrease' ELSE 'No change' END AS change
FROM (SELECT order_month, current_sales, lag(current_sales) OVER (ORDER BY order_month) AS previous_sales
      FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
                   CAST(sum(sales_amount) AS BIGINT) AS current_sales
            FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m) t
ORDER BY order_month
