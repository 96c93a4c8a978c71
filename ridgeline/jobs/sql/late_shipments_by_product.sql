-- needs: silver_sales
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS lines,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       avg(sls_ship_dt - sls_due_dt) FILTER (WHERE sls_ship_dt > sls_due_dt) AS avg_days_late,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) / count(*) AS late_share
FROM silver_sales
WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
GROUP BY 1
