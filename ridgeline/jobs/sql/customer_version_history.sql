-- Every distinct cleansed customer version with the range of dates it was valid.
WITH versions AS (
    SELECT DISTINCT
        cst_id,
        cst_key,
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
        CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gndr,
        cst_create_date AS valid_from
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
)
SELECT *, lead(valid_from) OVER later - 1 AS valid_to, lead(1) OVER later IS NULL AS is_current
FROM versions
WINDOW later AS (
        PARTITION BY cst_id
        ORDER BY valid_from NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                 cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
)
