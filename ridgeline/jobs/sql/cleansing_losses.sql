-- Raw codes and dates that the cleansing rules do not understand, with their rows.
WITH cleaned AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
           upper(trim(cst_marital_status, ' ')) IN ('S', 'M') AS known FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, upper(trim(cst_gndr, ' ')) IN ('M', 'F') FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', 'prd_line', prd_line, upper(trim(prd_line, ' ')) IN ('M', 'R', 'S') FROM crm_prd_info
    UNION ALL
    SELECT 'erp_cust_az12', 'gen', gen, upper(trim(gen, ' ')) IN ('F', 'FEMALE', 'M', 'MALE') FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_cust_az12', 'bdate', strftime(bdate, '%Y-%m-%d'), bdate BETWEEN DATE '1924-12-30' AND DATE '2025-01-01' FROM erp_cust_az12
    UNION ALL
    SELECT 'crm_sales_detail', d.column_name, nullif(d.value, 0)::VARCHAR,
           d.value BETWEEN 10000000 AND 99999999 AND try_strptime(d.value::VARCHAR, '%Y%m%d') IS NOT NULL
    FROM (SELECT unnest([{'column_name': 'sls_order_dt', 'value': sls_order_dt},
                         {'column_name': 'sls_ship_dt', 'value': sls_ship_dt},
                         {'column_name': 'sls_due_dt', 'value': sls_due_dt}]) AS d FROM crm_sales_detail)
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM cleaned
WHERE trim(raw_value, ' ') <> '' AND NOT known
GROUP BY ALL
