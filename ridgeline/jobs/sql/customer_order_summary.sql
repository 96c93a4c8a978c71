-- needs: fact_sales, dim_customers
SELECT f.customer_key, min(c.customer_id) AS customer_id, min(f.order_date) AS first_order_date,
       max(f.order_date) AS last_order_date, count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key
