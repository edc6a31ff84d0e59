SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month_start,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT sls_cust_id) AS BIGINT) AS total_customers
FROM silver_crm_sales_details
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
ORDER BY 1
