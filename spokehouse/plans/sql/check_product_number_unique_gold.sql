SELECT product_number, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_products GROUP BY product_number HAVING count(*) > 1
