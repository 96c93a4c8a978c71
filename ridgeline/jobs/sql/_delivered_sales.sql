-- needs: _classified_lines
-- Accepted delivered sales lines, typed.
SELECT TRY_CAST(nullif(fields[1], '') AS VARCHAR) AS sls_order_num,
       TRY_CAST(nullif(fields[2], '') AS VARCHAR) AS sls_prd_key,
       TRY_CAST(nullif(fields[3], '') AS VARCHAR) AS sls_cust_id,
       TRY_CAST(nullif(fields[4], '') AS INTEGER) AS sls_order_dt,
       TRY_CAST(nullif(fields[5], '') AS INTEGER) AS sls_ship_dt,
       TRY_CAST(nullif(fields[6], '') AS INTEGER) AS sls_due_dt,
       TRY_CAST(nullif(fields[7], '') AS INTEGER) AS sls_sales,
       TRY_CAST(nullif(fields[8], '') AS INTEGER) AS sls_quantity,
       TRY_CAST(nullif(fields[9], '') AS INTEGER) AS sls_price
FROM _classified_lines WHERE table_name = 'crm_sales_detail' AND reason IS NULL
