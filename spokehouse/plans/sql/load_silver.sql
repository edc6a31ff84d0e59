SELECT 'silver.crm_cust_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_crm_cust_info
UNION ALL
SELECT 'silver.crm_prd_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_crm_prd_info
UNION ALL
SELECT 'silver.crm_sales_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_crm_sales_details
UNION ALL
SELECT 'silver.erp_loc_a101' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_erp_loc_a101
UNION ALL
SELECT 'silver.erp_cust_az12' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_erp_cust_az12
UNION ALL
SELECT 'silver.erp_px_cat_g1v2' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_erp_px_cat_g1v2
