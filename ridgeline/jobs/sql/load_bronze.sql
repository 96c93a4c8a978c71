-- needs: _classified_lines
SELECT t.table_name,
       CAST(count(c.line_id) FILTER (WHERE c.reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(c.line_id) FILTER (WHERE c.reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM (SELECT 'crm_cust_info' AS table_name UNION ALL SELECT 'crm_prd_info' AS table_name UNION ALL SELECT 'crm_sales_detail' AS table_name UNION ALL SELECT 'erp_cust_az12' AS table_name UNION ALL SELECT 'erp_loc_a101' AS table_name UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name) t LEFT JOIN _classified_lines c ON c.table_name = t.table_name
GROUP BY t.table_name
