-- Identifier spellings linked into clusters (connected components by reachability).
WITH RECURSIVE nodes AS (
    SELECT DISTINCT 'crm_id' AS source, CAST(cst_id AS VARCHAR) AS value FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION SELECT DISTINCT 'crm_key', cst_key FROM crm_cust_info WHERE cst_key IS NOT NULL AND trim(cst_key, ' ') != ''
    UNION SELECT DISTINCT 'erp_demo', cid FROM erp_cust_az12 WHERE cid IS NOT NULL AND trim(cid, ' ') != ''
    UNION SELECT DISTINCT 'erp_loc', cid FROM erp_loc_a101 WHERE cid IS NOT NULL AND trim(cid, ' ') != ''
    UNION SELECT DISTINCT 'sales', sls_cust_id FROM crm_sales_detail WHERE sls_cust_id IS NOT NULL AND trim(sls_cust_id, ' ') != ''
), ids AS (
    SELECT source, value, source || ':' || value AS id FROM nodes
), numbers AS (
    SELECT *, replace(CASE WHEN upper(trim(value, ' ')) LIKE 'NAS%' THEN substring(upper(trim(value, ' ')), 4)
                           ELSE upper(trim(value, ' ')) END, '-', '') AS norm
    FROM ids WHERE source IN ('crm_key', 'erp_demo', 'erp_loc')
), edges AS (
    SELECT 'crm_id:' || CAST(cst_id AS VARCHAR) AS src, 'crm_key:' || cst_key AS dst
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL AND trim(cst_key, ' ') != ''
    UNION
    SELECT a.id, b.id FROM numbers a JOIN numbers b ON a.norm = b.norm
    WHERE a.source = 'crm_key' AND b.source != 'crm_key'
    UNION
    SELECT s.id, c.id FROM ids s JOIN ids c
      ON c.source = 'crm_id'
     AND c.value = CAST(CASE WHEN regexp_full_match(trim(s.value, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.value, ' ') AS BIGINT) END AS VARCHAR)
    WHERE s.source = 'sales'
), links AS (
    SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
), reach(id, label) AS (
    SELECT id, id FROM ids
    UNION
    SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.id
)
SELECT i.source, i.value, min(r.label) AS cluster
FROM ids i JOIN reach r ON r.id = i.id
GROUP BY i.source, i.value
