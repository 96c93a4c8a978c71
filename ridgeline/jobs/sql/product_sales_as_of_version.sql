-- needs: silver_sales, silver_products
SELECT p.prd_id, min(p.prd_key) AS product_number, count(*) AS lines, sum(s.sls_sales)::BIGINT AS revenue,
       sum(CAST(p.prd_cost AS BIGINT) * s.sls_quantity)::BIGINT AS cost_total,
       (sum(s.sls_sales) - sum(CAST(p.prd_cost AS BIGINT) * s.sls_quantity))::BIGINT AS margin
FROM silver_sales s
JOIN silver_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
WHERE s.sls_order_dt IS NOT NULL
GROUP BY p.prd_id
