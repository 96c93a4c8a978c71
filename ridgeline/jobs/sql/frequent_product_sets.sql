-- Product sets contained in at least one percent of orders (level-wise search).
WITH RECURSIVE baskets AS (
    SELECT sls_order_num, list(DISTINCT upper(rtrim(sls_prd_key, ' '))) FILTER (WHERE sls_prd_key IS NOT NULL) AS items
    FROM crm_sales_detail GROUP BY sls_order_num
), n AS (
    SELECT count(*) AS n FROM baskets
), singles AS (
    SELECT item, count(*) AS orders
    FROM (SELECT DISTINCT sls_order_num, unnest(items) AS item FROM baskets)
    GROUP BY item
    HAVING count(*) * 100 >= (SELECT n FROM n)
), sets(items, orders) AS (
    SELECT [item], orders FROM singles
    UNION ALL
    SELECT cand, cnt FROM (
        SELECT list_append(s.items, f.item) AS cand,
               (SELECT count(*) FROM baskets b WHERE list_has_all(b.items, list_append(s.items, f.item))) AS cnt
        FROM sets s JOIN singles f ON f.item > s.items[-1]
    ) grown
    WHERE cnt * 100 >= (SELECT n FROM n)
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(orders AS BIGINT) AS orders FROM sets
