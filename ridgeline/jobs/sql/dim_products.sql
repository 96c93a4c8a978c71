-- needs: silver_products, silver_categories
-- Product dimension: current versions with their category, numbered by product id.
SELECT
    row_number() OVER (
        ORDER BY product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST,
                 category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
                 maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, start_date NULLS FIRST
    ) AS product_key,
    *
FROM (
    SELECT
        cp.prd_id AS product_id,
        cp.prd_key AS product_number,
        cp.prd_nm AS product_name,
        cp.cat_id AS category_id,
        ep.cat AS category,
        ep.subcat AS subcategory,
        ep.maintenance AS maintenance,
        cp.prd_cost AS cost,
        cp.prd_line AS product_line,
        cp.prd_start_dt AS start_date
    FROM silver_products cp
    LEFT JOIN silver_categories ep ON upper(rtrim(cp.cat_id, ' ')) = upper(rtrim(ep.id, ' '))
    WHERE cp.prd_end_dt IS NULL
) joined
