-- needs: fact_sales, dim_products
SELECT p.category, p.subcategory, count(*) AS lines, sum(f.quantity)::BIGINT AS quantity,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
