-- needs: silver_customers, silver_products, silver_sales, silver_categories, silver_locations, silver_demographics
-- Rows written per silver table.
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS row_count
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_detail', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
