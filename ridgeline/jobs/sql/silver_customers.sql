-- Cleansed customers: one row per customer id, earliest version first.
SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                 cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) ranked
WHERE rn = 1
