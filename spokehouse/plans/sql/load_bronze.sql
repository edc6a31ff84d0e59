SELECT 'crm_cust_info' AS table_name, CAST((SELECT count(*) FROM crm_cust_info) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_crm_cust_info) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM crm_cust_info) - (SELECT count(*) FROM bronze_crm_cust_info) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'crm_prd_info' AS table_name, CAST((SELECT count(*) FROM crm_prd_info) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_crm_prd_info) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM bronze_crm_prd_info) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'crm_sales_details' AS table_name, CAST((SELECT count(*) FROM crm_sales_details) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_crm_sales_details) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM crm_sales_details) - (SELECT count(*) FROM bronze_crm_sales_details) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'erp_loc_a101' AS table_name, CAST((SELECT count(*) FROM erp_loc_a101) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_erp_loc_a101) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM erp_loc_a101) - (SELECT count(*) FROM bronze_erp_loc_a101) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'erp_cust_az12' AS table_name, CAST((SELECT count(*) FROM erp_cust_az12) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_erp_cust_az12) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM erp_cust_az12) - (SELECT count(*) FROM bronze_erp_cust_az12) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, CAST((SELECT count(*) FROM erp_px_cat_g1v2) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM bronze_erp_px_cat_g1v2) AS BIGINT) AS rows_loaded,
       CAST((SELECT count(*) FROM erp_px_cat_g1v2) - (SELECT count(*) FROM bronze_erp_px_cat_g1v2) AS BIGINT) AS rows_rejected
