SELECT CAST(count(customer_key) AS BIGINT) AS customer_count FROM dim_customers
