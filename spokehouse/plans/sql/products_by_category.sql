SELECT category, CAST(count(product_key) AS BIGINT) AS total_product
FROM dim_products GROUP BY category ORDER BY total_product DESC, category NULLS FIRST
