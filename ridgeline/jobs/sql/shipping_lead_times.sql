-- needs: silver_sales
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt IS NULL) AS missing_ship
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
