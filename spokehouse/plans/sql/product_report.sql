SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       CAST(12 * (year(TIMESTAMP '{as_of}') - year(last_sale_date))
            + month(TIMESTAMP '{as_of}') - month(last_sale_date) AS INTEGER) AS recency,
       CASE WHEN coalesce(total_sales, 0) > 50000 THEN 'High-Performer'
            WHEN coalesce(total_sales, 0) >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
       CAST(lifespan AS INTEGER) AS lifespan,
       total_orders, total_sales, total_quantity, total_customers,
       CAST(total_sales // nullif(total_quantity, 0) AS BIGINT) AS avg_selling_price,
       CAST(total_sales // nullif(total_orders, 0) AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN lifespan IS NULL OR lifespan = 0 THEN total_sales
                 ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_revenue
FROM (SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
             f.last_sale_date, f.total_orders, f.total_sales, f.total_quantity, f.total_customers,
             12 * (year(f.last_sale_date) - year(f.first_sale_date))
               + month(f.last_sale_date) - month(f.first_sale_date) AS lifespan
      FROM (SELECT product_key, min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
                   CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
                   CAST(sum(sales_amount) AS BIGINT) AS total_sales,
                   CAST(sum(quantity) AS BIGINT) AS total_quantity,
                   CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
            FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) f
      JOIN dim_products p ON p.product_key = f.product_key) t
ORDER BY product_key
