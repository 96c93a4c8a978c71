-- Products on at least one percent of all sales lines, with exact line counts.
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(count(*) AS DOUBLE) AS lines_estimate
FROM crm_sales_detail
WHERE sls_prd_key IS NOT NULL
GROUP BY 1
HAVING count(*) * 100 >= (SELECT count(*) FROM crm_sales_detail)
