-- needs: silver_customers, _delivered_customers
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY line_id DESC) AS rn
        FROM _delivered_customers WHERE cst_id IS NOT NULL
    ) ranked WHERE rn = 1
)
SELECT * FROM silver_customers WHERE cst_id NOT IN (SELECT cst_id FROM latest)
UNION ALL
SELECT cst_id, cst_key, trim(cst_firstname, ' '), trim(cst_lastname, ' '),
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END,
       cst_create_date, TIMESTAMP '2025-01-01 00:00:00'
FROM latest
