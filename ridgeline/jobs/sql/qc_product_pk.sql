-- needs: silver_products
SELECT prd_id, count(*) AS duplicate_count FROM silver_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
