-- needs: fact_sales, dim_customers
SELECT date_trunc('month', first_order)::DATE AS first_order_month, count(DISTINCT customer_id) AS new_customers
FROM (
    SELECT c.customer_id, min(f.order_date) AS first_order
    FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1
) firsts
GROUP BY 1
