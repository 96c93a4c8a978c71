-- needs: dim_customers
SELECT gender, marital_status, count(*) AS customers FROM dim_customers GROUP BY 1, 2
