SELECT CAST(count(DISTINCT product_key) AS BIGINT) AS product_count FROM dim_products
