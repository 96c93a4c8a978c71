-- needs: fact_sales, dim_products
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_number NULLS FIRST) AS INTEGER) AS rank, *
FROM (
    SELECT p.product_number, coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue, sum(f.quantity)::BIGINT AS quantity
    FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY 1
) per_number
ORDER BY revenue DESC, product_number NULLS FIRST
LIMIT 10
