-- Delivered data lines with their target table, split fields and rejection reason (null when accepted).
SELECT line_id, file_path, line_no, line, table_name, fields,
    CASE table_name
        WHEN 'crm_cust_info' THEN CASE WHEN len(fields) != 7 THEN 'field_count' ELSE coalesce(
                CASE WHEN nullif(fields[1], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[1], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[1], '') AS BIGINT) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[3], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[4], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[5], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[6], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[7], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(nullif(fields[7], '') AS DATE) IS NULL) THEN 'bad_date' WHEN length(nullif(fields[7], '')) > 50 THEN 'too_long' END) END
        WHEN 'crm_prd_info' THEN CASE WHEN len(fields) != 7 THEN 'field_count' ELSE coalesce(
                CASE WHEN nullif(fields[1], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[1], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[1], '') AS BIGINT) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[3], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[4], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[4], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[4], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[4], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[5], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[6], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[6], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') OR TRY_CAST(nullif(fields[6], '') AS TIMESTAMP) IS NULL) THEN 'bad_date' WHEN length(nullif(fields[6], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[7], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[7], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') OR TRY_CAST(nullif(fields[7], '') AS TIMESTAMP) IS NULL) THEN 'bad_date' WHEN length(nullif(fields[7], '')) > 50 THEN 'too_long' END) END
        WHEN 'crm_sales_detail' THEN CASE WHEN len(fields) != 9 THEN 'field_count' ELSE coalesce(
                CASE WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[3], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[4], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[4], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[4], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[4], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[5], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[5], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[5], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[5], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[6], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[6], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[6], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[6], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[7], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[7], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[7], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[7], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[8], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[8], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[8], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[8], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[9], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[9], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[9], '') AS INTEGER) IS NULL) THEN 'bad_integer' WHEN length(nullif(fields[9], '')) > 50 THEN 'too_long' END) END
        WHEN 'erp_cust_az12' THEN CASE WHEN len(fields) != 3 THEN 'field_count' ELSE coalesce(
                CASE WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN nullif(fields[2], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(nullif(fields[2], '') AS DATE) IS NULL) THEN 'bad_date' WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[3], '')) > 50 THEN 'too_long' END) END
        WHEN 'erp_loc_a101' THEN CASE WHEN len(fields) != 2 THEN 'field_count' ELSE coalesce(
                CASE WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END) END
        WHEN 'erp_px_cat_g1v2' THEN CASE WHEN len(fields) != 4 THEN 'field_count' ELSE coalesce(
                CASE WHEN length(nullif(fields[1], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[2], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[3], '')) > 50 THEN 'too_long' END,
                CASE WHEN length(nullif(fields[4], '')) > 50 THEN 'too_long' END) END
    END AS reason
FROM (
    SELECT *, string_split(line, ',') AS fields,
        CASE regexp_extract(file_path, '([^/]+)_[0-9]+\.csv$', 1)
             WHEN 'cust_info' THEN 'crm_cust_info'
             WHEN 'prd_info' THEN 'crm_prd_info'
             WHEN 'sales_details' THEN 'crm_sales_detail'
             WHEN 'CUST_AZ12' THEN 'erp_cust_az12'
             WHEN 'LOC_A101' THEN 'erp_loc_a101'
             WHEN 'PX_CAT_G1V2' THEN 'erp_px_cat_g1v2'
        END AS table_name
    FROM extract_lines
) split
WHERE table_name IS NOT NULL AND line_no != 1 AND line != ''
