-- The last drill level of the latest successful session.
SELECT * EXCLUDE (combos), req - allocated AS gap, if(req > 0, greatest(0, least(100, 100 * gap / req)), 0) AS gap_pct
FROM ${line_sizes} SEMI JOIN ${latest_session} USING (session_id)
