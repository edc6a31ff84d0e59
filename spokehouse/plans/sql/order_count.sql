SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS order_count FROM fact_sales
