-- needs: silver_sales, dim_customers, dim_products
SELECT 'product' AS key_type, sls_prd_key AS key_value, count(*) AS lines
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY 2
UNION ALL
SELECT 'customer', sls_cust_id, count(*)
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = CASE WHEN regexp_full_match(trim(s.sls_cust_id, ' '), '[+-]?[0-9]+')
                                                                           THEN TRY_CAST(trim(s.sls_cust_id, ' ') AS BIGINT) END)
GROUP BY 2
