-- needs: silver_sales
SELECT sls_order_num AS order_number, min(sls_order_dt) AS order_date, count(*) AS lines,
       sum(sls_quantity)::BIGINT AS units, coalesce(sum(sls_sales), 0)::BIGINT AS amount,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS distinct_products
FROM silver_sales GROUP BY 1
