SELECT category, subcategory, product_name FROM dim_products
