-- needs: silver_sales, dim_customers, dim_products
-- Sales fact: every cleansed line with the keys of all matching dimension rows.
SELECT
    ss.sls_order_num AS order_number,
    gc.customer_key,
    gp.product_key,
    ss.sls_order_dt AS order_date,
    ss.sls_ship_dt AS ship_date,
    ss.sls_due_dt AS due_date,
    ss.sls_sales AS sales_amount,
    ss.sls_quantity AS quantity,
    ss.sls_price AS price
FROM silver_sales ss
LEFT JOIN dim_customers gc
    ON gc.customer_id = CASE WHEN regexp_full_match(trim(ss.sls_cust_id, ' '), '[+-]?[0-9]+')
                             THEN TRY_CAST(trim(ss.sls_cust_id, ' ') AS BIGINT) END
LEFT JOIN dim_products gp
    ON upper(rtrim(gp.product_number, ' ')) = upper(rtrim(ss.sls_prd_key, ' '))
