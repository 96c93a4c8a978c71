-- needs: fact_sales, dim_products
WITH yearly AS (
    SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT y.category, y.order_year, y.revenue, pr.revenue AS prev_revenue,
       CASE WHEN pr.revenue IS NULL OR pr.revenue = 0 THEN NULL ELSE (y.revenue - pr.revenue) / pr.revenue END AS growth
FROM yearly y
LEFT JOIN yearly pr ON pr.category IS NOT DISTINCT FROM y.category AND pr.order_year = y.order_year - 1
