-- Planned and shipped shares of every attribute value in the week's sessions.
WITH shipments AS (FROM alloc_history SEMI JOIN ${week_sessions} USING (session_id) WHERE ship_qty > 0),
planned AS (
    SELECT session_id, maj_cat, dim, attr_val, coalesce(avg(share), 0) AS share
    FROM (
        SELECT session_id, maj_cat, unnest(range(1, 9)) AS dim,
               unnest([merge_rng_seg, rng_seg, m_yarn_02, weave_2, fab, clr, m_vnd_cd, fit]) AS attr_val,
               unnest([merge_rng_seg_cont, rng_seg_cont, m_yarn_02_cont, weave_2_cont, fab_cont, clr_cont,
                       m_vnd_cd_cont, fit_cont]) AS share
        FROM listing_history SEMI JOIN ${week_sessions} USING (session_id)
    )
    GROUP BY ALL
), shipped AS (
    SELECT session_id, maj_cat, dim, attr_val, sum(ship_qty) AS units
    FROM (
        SELECT session_id, maj_cat, ship_qty, unnest(range(1, 9)) AS dim,
               unnest([merge_rng_seg, rng_seg, m_yarn_02, weave_2, fab, clr, m_vnd_cd, fit]) AS attr_val
        FROM shipments
    )
    GROUP BY ALL
)
SELECT session_id, maj_cat,
       ['MERGE_RNG_SEG', 'RNG_SEG', 'M_YARN_02', 'WEAVE_2', 'FAB', 'CLR', 'M_VND_CD', 'FIT'][dim] AS attr_dim,
       attr_val, coalesce(share, 0) AS plan_share, coalesce(units, 0) AS ship_qty,
       coalesce(units / all_units, 0) AS actual_share,
       if(units IS NULL, 'listed_only', if(share IS NULL, 'shipped_only', 'both')) AS presence
FROM planned
FULL JOIN shipped USING (session_id, maj_cat, dim, attr_val)
LEFT JOIN (SELECT session_id, maj_cat, sum(ship_qty) AS all_units FROM shipments GROUP BY ALL)
    USING (session_id, maj_cat)
WHERE maj_cat IS NOT NULL AND attr_val IS NOT NULL
