-- needs: fact_sales, dim_products
SELECT p.product_line, date_trunc('month', f.order_date)::DATE AS order_month, count(*) AS lines,
       coalesce(sum(f.quantity), 0)::BIGINT AS quantity, coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
