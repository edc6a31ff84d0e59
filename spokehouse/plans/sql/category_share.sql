SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales IS NULL OR overall_sales = 0 THEN NULL
            ELSE concat(CASE WHEN h IS NULL THEN ''
                             ELSE concat(CASE WHEN h < 0 THEN '-' ELSE '' END,
                                         CAST(abs(h) // 100 AS VARCHAR),
                                         CASE WHEN abs(h) % 100 = 0 THEN ''
                                              WHEN abs(h) % 10 = 0 THEN concat('.', CAST((abs(h) % 100) // 10 AS VARCHAR))
                                              ELSE concat('.', lpad(CAST(abs(h) % 100 AS VARCHAR), 2, '0')) END) END,
                        '%') END AS percentage_of_total
FROM (SELECT category, total_sales, overall_sales,
             CASE WHEN overall_sales <> 0 THEN
                  sign(total_sales) * sign(overall_sales)
                  * ((20000 * abs(CAST(total_sales AS HUGEINT)) + abs(CAST(overall_sales AS HUGEINT)))
                     // (2 * abs(CAST(overall_sales AS HUGEINT)))) END AS h
      FROM (SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
            FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
                  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
                  GROUP BY p.category) c) s) t
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
