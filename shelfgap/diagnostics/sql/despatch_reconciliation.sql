-- Units at each despatch stage per session, store and category.
WITH lines AS (
    SELECT session_id, st_cd AS store, maj_cat, max(qty) AS q, max(bdc_qty) AS b, max(do_qty) AS d
    FROM pending_allocs
    WHERE id IS NOT NULL
    GROUP BY id, session_id, st_cd, maj_cat
)
SELECT session_id, store, maj_cat, coalesce(s, 0) AS shipped_qty, coalesce(q, 0)::BIGINT AS approved_qty,
       coalesce(b, 0) AS confirmed_qty, coalesce(d, 0) AS ordered_qty,
       CASE WHEN approved_qty < shipped_qty THEN 'approval' WHEN confirmed_qty < approved_qty THEN 'confirmation'
            WHEN ordered_qty < confirmed_qty THEN 'delivery_order' ELSE 'none' END AS stalled_at
FROM (SELECT session_id, werks AS store, maj_cat, sum(ship_qty) AS s FROM alloc_history GROUP BY ALL)
FULL JOIN (SELECT session_id, store, maj_cat, sum(q) AS q, sum(b) AS b, sum(d) AS d FROM lines GROUP BY ALL)
    USING (session_id, store, maj_cat)
WHERE session_id IS NOT NULL AND store IS NOT NULL AND maj_cat IS NOT NULL
