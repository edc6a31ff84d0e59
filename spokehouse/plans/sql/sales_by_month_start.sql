SELECT order_date_key AS order_date, total_sales, total_customers, total_quantity FROM (
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date_key ORDER BY order_date_key) t ORDER BY order_date
