-- Demographics: NAS prefix stripped once, impossible birth dates nulled, gender decoded.
SELECT
    CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate < DATE '1924-12-30' OR bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
         ELSE 'Unknown' END AS gen,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
