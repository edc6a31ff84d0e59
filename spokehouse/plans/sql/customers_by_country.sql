SELECT country, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM dim_customers GROUP BY country ORDER BY total_customers DESC, country NULLS FIRST
