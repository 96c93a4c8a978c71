-- needs: silver_products
SELECT prd_key AS product_number, count(*) AS versions, min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       min(prd_cost) AS min_cost, max(prd_cost) AS max_cost, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_versions
FROM silver_products GROUP BY 1
