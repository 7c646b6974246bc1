-- Rule R8.
WITH gaps AS (
    SELECT 'R8' AS rule_id, session_id, run_date, 'PIPELINE' AS attr_dim, 'BDC' AS attr_val,
           total_lost_qty AS lost_qty, 'escalate' AS fix_action, 1.5 AS factor, 1 AS own_priority
    FROM ${latest_session}
    JOIN ${despatch_backlog_stores} ON total_lost_qty > 100000 AND run_date >= ${as_of-1}
)
FROM ${scored_gaps}
