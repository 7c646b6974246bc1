-- Sent share `s` and expected share `e` for each size that a shipped article was sent or wanted in.
WITH sent AS (
    SELECT session_id, run_date, werks AS store, maj_cat, gen_art_number, sz, ship_qty
    FROM alloc_history JOIN ${week_sessions} USING (session_id)
    WHERE ship_qty > 0 AND sz IS NOT NULL AND werks IS NOT NULL AND maj_cat IS NOT NULL
      AND gen_art_number IS NOT NULL
), expected AS ${expected_size_mix},
sizes AS (
    SELECT session_id, run_date, store, maj_cat, gen_art_number, sz, sum(ship_qty) AS sent_qty
    FROM (
        FROM sent
        UNION ALL
        SELECT session_id, run_date, store, maj_cat, gen_art_number, expected.sz, 0
        FROM sent JOIN expected USING (store, maj_cat)
        WHERE expected_share > 0
    )
    GROUP BY ALL
)
SELECT sizes.*,
       sum(sent_qty) OVER (PARTITION BY session_id, store, maj_cat, gen_art_number) AS sent_total,
       sent_qty / sent_total AS s,
       coalesce(expected_share, 0) AS e
FROM sizes LEFT JOIN expected USING (store, maj_cat, sz)
