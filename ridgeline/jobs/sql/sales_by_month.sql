-- needs: fact_sales
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_number) AS orders,
       count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM fact_sales GROUP BY 1
