SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age IS NULL THEN 'n/a' WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN coalesce(lifespan, 0) >= 12 AND coalesce(total_sales, 0) > 5000 THEN 'VIP'
            WHEN coalesce(lifespan, 0) >= 12 THEN 'Regular' ELSE 'New' END AS customer_segment,
       last_order_date,
       CAST(12 * (year(TIMESTAMP '{as_of}') - year(last_order_date))
            + month(TIMESTAMP '{as_of}') - month(last_order_date) AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products,
       CAST(lifespan AS INTEGER) AS lifespan,
       CAST(total_sales // nullif(total_orders, 0) AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN lifespan IS NULL OR lifespan = 0 THEN total_sales
                 ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spend
FROM (SELECT c.customer_key, c.customer_number,
             concat_ws(' ', c.first_name, c.last_name) AS customer_name,
             CAST(year(TIMESTAMP '{as_of}') - year(c.birthdate) AS INTEGER) AS age,
             f.last_order_date, f.total_orders, f.total_sales, f.total_quantity, f.total_products,
             12 * (year(f.last_order_date) - year(f.first_order_date))
               + month(f.last_order_date) - month(f.first_order_date) AS lifespan
      FROM (SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
                   CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
                   CAST(sum(sales_amount) AS BIGINT) AS total_sales,
                   CAST(sum(quantity) AS BIGINT) AS total_quantity,
                   CAST(count(DISTINCT product_key) AS BIGINT) AS total_products
            FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) f
      JOIN dim_customers c ON c.customer_key = f.customer_key) t
ORDER BY customer_key
