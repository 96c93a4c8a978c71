-- needs: _classified_lines
-- Accepted delivered customer lines, typed, with their line id.
SELECT line_id,
       TRY_CAST(nullif(fields[1], '') AS BIGINT) AS cst_id,
       TRY_CAST(nullif(fields[2], '') AS VARCHAR) AS cst_key,
       TRY_CAST(nullif(fields[3], '') AS VARCHAR) AS cst_firstname,
       TRY_CAST(nullif(fields[4], '') AS VARCHAR) AS cst_lastname,
       TRY_CAST(nullif(fields[5], '') AS VARCHAR) AS cst_marital_status,
       TRY_CAST(nullif(fields[6], '') AS VARCHAR) AS cst_gndr,
       TRY_CAST(nullif(fields[7], '') AS DATE) AS cst_create_date
FROM _classified_lines WHERE table_name = 'crm_cust_info' AND reason IS NULL
