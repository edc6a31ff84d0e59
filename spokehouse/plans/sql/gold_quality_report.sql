SELECT 'check_customer_key_unique' AS check_name, CAST(count(*) AS BIGINT) AS rows_returned, count(*) = 0 AS passed
FROM (
SELECT customer_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
) check_customer_key_unique
UNION ALL
SELECT 'check_product_key_unique' AS check_name, CAST(count(*) AS BIGINT) AS rows_returned, count(*) = 0 AS passed
FROM (
SELECT product_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_products GROUP BY product_key HAVING count(*) > 1
) check_product_key_unique
UNION ALL
SELECT 'check_customer_id_unique_gold' AS check_name, CAST(count(*) AS BIGINT) AS rows_returned, count(*) = 0 AS passed
FROM (
SELECT customer_id, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
) check_customer_id_unique_gold
UNION ALL
SELECT 'check_product_number_unique_gold' AS check_name, CAST(count(*) AS BIGINT) AS rows_returned, count(*) = 0 AS passed
FROM (
SELECT product_number, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_products GROUP BY product_number HAVING count(*) > 1
) check_product_number_unique_gold
UNION ALL
SELECT 'check_fact_orphans' AS check_name, CAST(count(*) AS BIGINT) AS rows_returned, count(*) = 0 AS passed
FROM (
SELECT f.*,
       c.customer_key AS dim_customer_key, c.customer_id, c.customer_number, c.first_name, c.last_name,
       c.country, c.marital_status, c.gender, c.birthdate, c.create_date,
       p.product_key AS dim_product_key, p.product_id, p.product_number, p.product_name, p.category_id,
       p.category, p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.customer_key IS NULL OR f.product_key IS NULL
) check_fact_orphans
