-- Expected size shares from the week's sales, or else from the size plan.
WITH sold AS (
    SELECT store_code AS store, maj_cat, sz, coalesce(sum(sale_qty), 0) AS units
    FROM ${sized_sales}
    WHERE sales_day BETWEEN ${as_of-7} AND ${as_of}
    GROUP BY ALL
), served AS (
    SELECT store, maj_cat, coalesce(sum(units), 0) AS net
    FROM (
        SELECT DISTINCT werks AS store, maj_cat
        FROM alloc_history JOIN ${week_sessions} USING (session_id)
        WHERE ship_qty > 0 AND sz IS NOT NULL AND werks IS NOT NULL
    ) LEFT JOIN sold USING (store, maj_cat)
    GROUP BY ALL
)
SELECT store, maj_cat, sz, 'SALES_L7D' AS demand_source, units AS demand_qty, units / net AS expected_share
FROM served JOIN sold USING (store, maj_cat)
WHERE net > 0
UNION ALL
SELECT store, maj_cat, sz, 'BASELINE_CONT_SZ', NULL, avg(cont) / 100
FROM served JOIN size_plan USING (maj_cat)
WHERE net = 0 AND sz IS NOT NULL
GROUP BY store, maj_cat, sz
