-- needs: silver_customers, silver_demographics, silver_locations
-- Customer dimension numbered by customer id, ties by the other columns.
SELECT
    row_number() OVER (
        ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                 last_name NULLS FIRST, marital_status NULLS FIRST, country NULLS FIRST,
                 gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST
    ) AS customer_key,
    *
FROM (
    SELECT
        ci.cst_id AS customer_id,
        ci.cst_key AS customer_number,
        ci.cst_firstname AS first_name,
        ci.cst_lastname AS last_name,
        ci.cst_marital_status AS marital_status,
        el.cntry AS country,
        CASE WHEN ci.cst_gndr != 'Unknown' THEN ci.cst_gndr ELSE coalesce(ec.gen, 'Unknown') END AS gender,
        ec.bdate AS birthdate,
        ci.cst_create_date AS create_date
    FROM silver_customers ci
    LEFT JOIN silver_demographics ec ON upper(rtrim(ec.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
    LEFT JOIN silver_locations el ON upper(rtrim(el.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
) joined
