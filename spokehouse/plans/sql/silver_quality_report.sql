SELECT 'check_customer_id' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM silver_crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
) check_customer_id
UNION ALL
SELECT 'check_customer_key_spaces' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT cst_key FROM silver_crm_cust_info WHERE cst_key <> trim(cst_key, ' ')
) check_customer_key_spaces
UNION ALL
SELECT 'domain_marital_status' AS check_name, 'domain' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info
) domain_marital_status
UNION ALL
SELECT 'check_product_id' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM silver_crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
) check_product_id
UNION ALL
SELECT 'check_product_name_spaces' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')
) check_product_name_spaces
UNION ALL
SELECT 'check_product_cost' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
) check_product_cost
UNION ALL
SELECT 'domain_product_line' AS check_name, 'domain' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT prd_line FROM silver_crm_prd_info
) domain_product_line
UNION ALL
SELECT 'check_product_date_order' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT * FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt
) check_product_date_order
UNION ALL
SELECT 'check_raw_due_dates' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM bronze_crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
) check_raw_due_dates
UNION ALL
SELECT 'check_sales_date_order' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT * FROM silver_crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
) check_sales_date_order
UNION ALL
SELECT 'check_sales_consistency' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
WHERE sls_sales <> sls_quantity * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
) check_sales_consistency
UNION ALL
SELECT 'check_birthdate_range' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT DISTINCT bdate FROM silver_erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > CAST(TIMESTAMP '{as_of}' AS DATE)
) check_birthdate_range
UNION ALL
SELECT 'domain_gender' AS check_name, 'domain' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT gen FROM silver_erp_cust_az12
) domain_gender
UNION ALL
SELECT 'domain_country' AS check_name, 'domain' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry NULLS FIRST
) domain_country
UNION ALL
SELECT 'check_category_spaces' AS check_name, 'violation' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       count(*) = 0 AS passed
FROM (
SELECT * FROM silver_erp_px_cat_g1v2
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
) check_category_spaces
UNION ALL
SELECT 'domain_maintenance' AS check_name, 'domain' AS check_kind, CAST(count(*) AS BIGINT) AS rows_returned,
       CAST(NULL AS BOOLEAN) AS passed
FROM (
SELECT DISTINCT maintenance FROM silver_erp_px_cat_g1v2
) domain_maintenance
