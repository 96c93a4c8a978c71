-- needs: fact_sales, dim_customers
SELECT c.country, count(DISTINCT c.customer_id) AS customers, count(DISTINCT f.order_number) AS orders,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY 1
