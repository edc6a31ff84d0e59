SELECT product_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_products GROUP BY product_key HAVING count(*) > 1
