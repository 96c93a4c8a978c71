-- needs: silver_sales
WITH items AS (
    SELECT DISTINCT sls_order_num AS order_num, upper(rtrim(sls_prd_key, ' ')) AS item
    FROM silver_sales WHERE sls_prd_key IS NOT NULL
)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_num = b.order_num AND a.item < b.item
GROUP BY 1, 2
ORDER BY orders DESC, product_a, product_b
LIMIT 100
