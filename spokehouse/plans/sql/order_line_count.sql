SELECT CAST(count(order_number) AS BIGINT) AS order_line_count FROM fact_sales
