-- Rule R7.
WITH gaps AS (
    SELECT 'R7' AS rule_id, *, hold_qty AS lost_qty, 0.25 AS factor
    FROM ${hold_ratios} SEMI JOIN ${week_sessions} USING (session_id)
    WHERE fix_action IS NOT NULL
)
FROM ${scored_gaps}
