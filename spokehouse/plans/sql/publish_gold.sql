SELECT 'gold.dim_customers' AS relation_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL
SELECT 'gold.dim_products' AS relation_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_products
UNION ALL
SELECT 'gold.fact_sales' AS relation_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
