SELECT cost_range, CAST(count(*) AS BIGINT) AS total_products,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
FROM (SELECT CASE WHEN p.cost IS NULL THEN 'n/a'
                  WHEN p.cost < 100 THEN 'Below 100'
                  WHEN p.cost < 500 THEN '100-500'
                  WHEN p.cost < 1000 THEN '500-1000'
                  ELSE 'Above 1000' END AS cost_range,
             s.sales
      FROM dim_products p
      LEFT JOIN (SELECT product_key, sum(sales_amount) AS sales FROM fact_sales GROUP BY product_key) s
        ON s.product_key = p.product_key) b
GROUP BY cost_range
ORDER BY total_products DESC, cost_range
