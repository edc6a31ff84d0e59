SELECT category, subcategory, CAST(count(product_key) AS BIGINT) AS total_product
FROM dim_products GROUP BY category, subcategory
ORDER BY total_product DESC, category NULLS FIRST, subcategory NULLS FIRST
