SELECT CAST(sum(price) // count(price) AS BIGINT) AS average_price FROM fact_sales
