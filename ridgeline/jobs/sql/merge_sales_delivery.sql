-- needs: _delivered_sales
WITH merged AS (
    SELECT * FROM crm_sales_detail t
    WHERE NOT EXISTS (SELECT 1 FROM _delivered_sales d WHERE d.sls_order_num IS NOT DISTINCT FROM t.sls_order_num)
    UNION ALL
    SELECT * FROM _delivered_sales
)
SELECT
    sls_order_num,
    sls_prd_key,
    sls_cust_id,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != abs(sls_price) * sls_quantity
         THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
FROM merged
