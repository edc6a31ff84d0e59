SELECT customer_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
