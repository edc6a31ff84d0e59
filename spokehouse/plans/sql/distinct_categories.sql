SELECT DISTINCT category FROM dim_products ORDER BY category NULLS FIRST
