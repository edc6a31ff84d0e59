SELECT 'crm_cust_info' AS table_name, CASE WHEN length(cst_key) > 50 THEN 'cst_key' WHEN length(cst_firstname) > 50 THEN 'cst_firstname' WHEN length(cst_lastname) > 50 THEN 'cst_lastname' WHEN length(cst_marital_status) > 50 THEN 'cst_marital_status' WHEN length(cst_gndr) > 50 THEN 'cst_gndr' WHEN length(cst_create_date) > 50 THEN 'cst_create_date' END AS column_name, CASE WHEN length(cst_key) > 50 THEN cst_key WHEN length(cst_firstname) > 50 THEN cst_firstname WHEN length(cst_lastname) > 50 THEN cst_lastname WHEN length(cst_marital_status) > 50 THEN cst_marital_status WHEN length(cst_gndr) > 50 THEN cst_gndr WHEN length(cst_create_date) > 50 THEN cst_create_date END AS bad_value,
       CAST(length(CASE WHEN length(cst_key) > 50 THEN cst_key WHEN length(cst_firstname) > 50 THEN cst_firstname WHEN length(cst_lastname) > 50 THEN cst_lastname WHEN length(cst_marital_status) > 50 THEN cst_marital_status WHEN length(cst_gndr) > 50 THEN cst_gndr WHEN length(cst_create_date) > 50 THEN cst_create_date END) AS INTEGER) AS char_length
FROM crm_cust_info WHERE length(cst_key) > 50 OR length(cst_firstname) > 50 OR length(cst_lastname) > 50 OR length(cst_marital_status) > 50 OR length(cst_gndr) > 50 OR length(cst_create_date) > 50
UNION ALL
SELECT 'crm_prd_info' AS table_name, CASE WHEN length(prd_key) > 50 THEN 'prd_key' WHEN length(prd_nm) > 50 THEN 'prd_nm' WHEN length(prd_line) > 50 THEN 'prd_line' END AS column_name, CASE WHEN length(prd_key) > 50 THEN prd_key WHEN length(prd_nm) > 50 THEN prd_nm WHEN length(prd_line) > 50 THEN prd_line END AS bad_value,
       CAST(length(CASE WHEN length(prd_key) > 50 THEN prd_key WHEN length(prd_nm) > 50 THEN prd_nm WHEN length(prd_line) > 50 THEN prd_line END) AS INTEGER) AS char_length
FROM crm_prd_info WHERE length(prd_key) > 50 OR length(prd_nm) > 50 OR length(prd_line) > 50
UNION ALL
SELECT 'crm_sales_details' AS table_name, CASE WHEN length(sls_ord_num) > 50 THEN 'sls_ord_num' WHEN length(sls_prd_key) > 50 THEN 'sls_prd_key' END AS column_name, CASE WHEN length(sls_ord_num) > 50 THEN sls_ord_num WHEN length(sls_prd_key) > 50 THEN sls_prd_key END AS bad_value,
       CAST(length(CASE WHEN length(sls_ord_num) > 50 THEN sls_ord_num WHEN length(sls_prd_key) > 50 THEN sls_prd_key END) AS INTEGER) AS char_length
FROM crm_sales_details WHERE length(sls_ord_num) > 50 OR length(sls_prd_key) > 50
UNION ALL
SELECT 'erp_loc_a101' AS table_name, CASE WHEN length(cid) > 50 THEN 'cid' WHEN length(cntry) > 50 THEN 'cntry' END AS column_name, CASE WHEN length(cid) > 50 THEN cid WHEN length(cntry) > 50 THEN cntry END AS bad_value,
       CAST(length(CASE WHEN length(cid) > 50 THEN cid WHEN length(cntry) > 50 THEN cntry END) AS INTEGER) AS char_length
FROM erp_loc_a101 WHERE length(cid) > 50 OR length(cntry) > 50
UNION ALL
SELECT 'erp_cust_az12' AS table_name, CASE WHEN length(cid) > 50 THEN 'cid' WHEN length(gen) > 50 THEN 'gen' END AS column_name, CASE WHEN length(cid) > 50 THEN cid WHEN length(gen) > 50 THEN gen END AS bad_value,
       CAST(length(CASE WHEN length(cid) > 50 THEN cid WHEN length(gen) > 50 THEN gen END) AS INTEGER) AS char_length
FROM erp_cust_az12 WHERE length(cid) > 50 OR length(gen) > 50
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, CASE WHEN length(id) > 50 THEN 'id' WHEN length(cat) > 50 THEN 'cat' WHEN length(subcat) > 50 THEN 'subcat' WHEN length(maintenance) > 50 THEN 'maintenance' END AS column_name, CASE WHEN length(id) > 50 THEN id WHEN length(cat) > 50 THEN cat WHEN length(subcat) > 50 THEN subcat WHEN length(maintenance) > 50 THEN maintenance END AS bad_value,
       CAST(length(CASE WHEN length(id) > 50 THEN id WHEN length(cat) > 50 THEN cat WHEN length(subcat) > 50 THEN subcat WHEN length(maintenance) > 50 THEN maintenance END) AS INTEGER) AS char_length
FROM erp_px_cat_g1v2 WHERE length(id) > 50 OR length(cat) > 50 OR length(subcat) > 50 OR length(maintenance) > 50
