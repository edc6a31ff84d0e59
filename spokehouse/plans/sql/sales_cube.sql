, cells AS (
  SELECT year(f.order_date) AS order_year, month(f.order_date) AS order_month, c.country, p.category,
         f.sales_amount, f.quantity, f.order_number, f.customer_key
  FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
       LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL)
SELECT CASE WHEN grouping(order_month) = 0 THEN 'month' WHEN grouping(order_year) = 0 THEN 'year' ELSE 'all' END AS period_level,
       CAST(order_year AS INTEGER) AS order_year, CAST(order_month AS INTEGER) AS order_month,
       grouping(country) = 1 AS all_countries, country, grouping(category) = 1 AS all_categories, category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM cells
GROUP BY GROUPING SETS (
  (order_year, order_month, country, category), (order_year, order_month, country), (order_year, order_month, category), (order_year, order_month),
  (order_year, country, category), (order_year, country), (order_year, category), (order_year),
  (country, category), (country), (category), ())
