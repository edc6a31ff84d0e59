SELECT customer_id, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
