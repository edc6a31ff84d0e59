SELECT customer_segment, CAST(count(*) AS BIGINT) AS total_customers
FROM (SELECT CASE WHEN coalesce(lifespan, 0) >= 12 AND coalesce(spending, 0) > 5000 THEN 'VIP'
                  WHEN coalesce(lifespan, 0) >= 12 THEN 'Regular' ELSE 'New' END AS customer_segment
      FROM (SELECT customer_key,
                   12 * (year(max(order_date)) - year(min(order_date)))
                     + month(max(order_date)) - month(min(order_date)) AS lifespan,
                   sum(sales_amount) AS spending
            FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) h) s
GROUP BY customer_segment
ORDER BY total_customers DESC, customer_segment
