-- needs: fact_sales, dim_customers
WITH years AS (
    SELECT DISTINCT c.customer_id, CAST(year(f.order_date) AS INTEGER) AS order_year
    FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(order_year) AS first_year FROM years GROUP BY 1
)
SELECT y.order_year, count(*) AS active_customers,
       count(*) FILTER (WHERE fy.first_year < y.order_year) AS returning_customers,
       count(*) FILTER (WHERE fy.first_year < y.order_year) / count(*) AS returning_share
FROM years y JOIN firsts fy USING (customer_id)
GROUP BY 1
