-- needs: qc_customer_key_unique, qc_product_key_unique, qc_fact_integrity
-- Rows returned by each gold check.
SELECT 'qc_customer_key_unique' AS check_name, (SELECT count(*) FROM qc_customer_key_unique) AS result_rows
UNION ALL SELECT 'qc_product_key_unique', (SELECT count(*) FROM qc_product_key_unique)
UNION ALL SELECT 'qc_fact_integrity', (SELECT count(*) FROM qc_fact_integrity)
