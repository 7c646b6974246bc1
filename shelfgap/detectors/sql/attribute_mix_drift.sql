-- Rule R3.
WITH categories AS (
    SELECT session_id, run_date, maj_cat, sum(ship_qty) AS units
    FROM alloc_history JOIN ${week_sessions} USING (session_id)
    WHERE ship_qty > 0
    GROUP BY ALL
), drifts AS (
    SELECT *, round(actual_share - if(attr_dim = 'FIT', 0, plan_share), 9) AS drift
    FROM ${attribute_mix_alignment} JOIN categories USING (session_id, maj_cat)
    WHERE attr_dim <> 'MERGE_RNG_SEG'
), gaps AS (
    SELECT DISTINCT ON (session_id, maj_cat, attr_dim)
           'R3' AS rule_id, session_id, run_date, maj_cat, attr_dim, attr_val,
           abs(drift) * units AS lost_qty, 0.35 AS factor,
           CASE WHEN attr_dim IN ('CLR', 'M_VND_CD') AND drift < 0 THEN 'dc_redistribute'
                WHEN abs(drift) > 0.3 THEN 'escalate'
                ELSE if(attr_dim IN ('FAB', 'RNG_SEG', 'FIT'), 'manual_force', 'investigate') END AS fix_action
    FROM drifts
    WHERE abs(drift) > 0.15
    ORDER BY abs(drift) DESC, attr_val
)
FROM ${scored_gaps}
