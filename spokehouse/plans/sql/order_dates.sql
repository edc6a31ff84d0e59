SELECT order_date FROM fact_sales
