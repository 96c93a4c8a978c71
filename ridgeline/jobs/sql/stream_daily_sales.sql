-- needs: silver_sales
SELECT sls_order_dt AS order_date, count(*) AS lines, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
