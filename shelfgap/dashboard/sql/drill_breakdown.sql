-- Required against allocated units at the five drill levels.
WITH sized AS (FROM ${line_sizes} SEMI JOIN ${week_sessions} USING (session_id)),
by_dimension AS (
    SELECT *, unnest(combos) AS combo,
           unnest(['MERGE_RNG_SEG', 'RNG_SEG', 'M_YARN_02', 'WEAVE_2', 'FAB', 'CLR', 'M_VND_CD', 'FIT']) AS grid_attr
    FROM sized
), nodes (level, session_id, maj_cat, grid_attr, combo, sz, r, allocated) AS (
    SELECT 'size', session_id, maj_cat, grid_attr, combo, sz, sum(req), sum(allocated) FROM by_dimension GROUP BY ALL
    UNION ALL
    SELECT 'combo', session_id, maj_cat, grid_attr, combo, NULL, sum(req), sum(allocated) FROM by_dimension GROUP BY ALL
    UNION ALL
    SELECT 'grid', session_id, maj_cat, grid_attr, NULL, NULL, sum(req), sum(allocated) FROM by_dimension GROUP BY ALL
    UNION ALL
    SELECT 'majcat', session_id, maj_cat, NULL, NULL, NULL, sum(req), sum(allocated) FROM sized GROUP BY ALL
    UNION ALL
    SELECT 'session', session_id, NULL, NULL, NULL, NULL, sum(req), sum(allocated) FROM sized GROUP BY ALL
)
SELECT level, session_id, maj_cat, grid_attr, combo, sz, round(r, 6) AS req, allocated,
       round(r - allocated, 6) + 0 AS gap,
       if(req > 0, round(greatest(0, least(100, 100 * (r - allocated) / r))::DECIMAL(18, 9), 6), 0)::DOUBLE AS gap_pct,
       if(gap_pct >= 50, 'red', if(gap_pct >= 20, 'amber', 'green')) AS band
FROM nodes
