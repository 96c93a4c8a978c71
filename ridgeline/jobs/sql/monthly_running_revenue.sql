-- needs: fact_sales, dim_products
WITH monthly AS (
    SELECT p.category, date_trunc('month', f.order_date)::DATE AS order_month, coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT category, order_month, revenue,
       sum(revenue) OVER (PARTITION BY category ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_revenue
FROM monthly
