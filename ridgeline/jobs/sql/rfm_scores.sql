-- needs: fact_sales, dim_customers
WITH per_customer AS (
    SELECT c.customer_id, CAST(DATE '2025-01-01' - max(f.order_date) AS INTEGER) AS recency_days,
           count(DISTINCT f.order_number) AS frequency, coalesce(sum(f.sales_amount), 0)::BIGINT AS monetary
    FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1
), ranked AS (
    SELECT *, rank() OVER (ORDER BY recency_days ASC) AS r, rank() OVER (ORDER BY frequency DESC) AS fr,
           rank() OVER (ORDER BY monetary DESC) AS m, count(*) OVER () AS n
    FROM per_customer
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (r - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (m - 1) / n) AS INTEGER) AS m_score
FROM ranked
