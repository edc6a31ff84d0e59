SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS ordering_customer_count FROM fact_sales
