-- needs: silver_customers, silver_demographics, silver_locations, silver_sales, dim_customers, dim_products
SELECT 'customers' AS metric, (SELECT count(*) FROM silver_customers) AS value
UNION ALL SELECT 'customers_with_demographics', (SELECT count(*) FROM silver_customers c WHERE EXISTS (
    SELECT 1 FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))))
UNION ALL SELECT 'customers_with_location', (SELECT count(*) FROM silver_customers c WHERE EXISTS (
    SELECT 1 FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))))
UNION ALL SELECT 'sales_lines', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'lines_with_customer', (SELECT count(*) FROM silver_sales s WHERE EXISTS (
    SELECT 1 FROM dim_customers c WHERE c.customer_id = CASE WHEN regexp_full_match(trim(s.sls_cust_id, ' '), '[+-]?[0-9]+')
                                                             THEN TRY_CAST(trim(s.sls_cust_id, ' ') AS BIGINT) END))
UNION ALL SELECT 'lines_with_product', (SELECT count(*) FROM silver_sales s WHERE EXISTS (
    SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))))
