SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_customer_count FROM dim_customers
