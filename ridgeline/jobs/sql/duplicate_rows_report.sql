-- Rows, distinct rows and repeated rows per raw table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS distinct_rows
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info)) AS distinct_rows
    UNION ALL
    SELECT 'crm_sales_detail' AS table_name, (SELECT count(*) FROM crm_sales_detail) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_detail)) AS distinct_rows
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12)) AS distinct_rows
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101)) AS distinct_rows
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2)) AS distinct_rows
) counted
