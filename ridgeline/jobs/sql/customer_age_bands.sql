-- needs: fact_sales, dim_customers
WITH banded AS (
    SELECT customer_key, customer_id,
        CASE WHEN birthdate IS NULL THEN 'unknown'
             WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
             WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band
    FROM (
        SELECT *, 2025 - year(birthdate)
                  - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate) THEN 1 ELSE 0 END AS age
        FROM dim_customers
    ) aged
)
SELECT b.age_band, b.customers, coalesce(r.revenue, 0)::BIGINT AS revenue
FROM (SELECT age_band, count(DISTINCT customer_id) AS customers FROM banded GROUP BY 1) b
LEFT JOIN (
    SELECT age_band, sum(f.sales_amount) AS revenue
    FROM fact_sales f JOIN banded USING (customer_key) GROUP BY 1
) r USING (age_band)
