-- Rule R9. Jobs that tie in every ordering column are taken by status and then by quantity.
WITH jobs AS (
    SELECT *, lag(majcat_status) OVER history AS status_before, lag(majcat_ship_qty) OVER history AS shipped_before,
           avg(if(majcat_status = 'DONE', 1, 0)) OVER (PARTITION BY maj_cat) AS success_rate
    FROM ${silver_session_majcat}
    WHERE maj_cat IS NOT NULL AND ${as_of} - run_date BETWEEN 0 AND 7
    WINDOW history AS (
        PARTITION BY maj_cat
        ORDER BY started_at, session_id, majcat_created_at, batch_id NULLS LAST,
                 majcat_status NULLS FIRST, majcat_ship_qty NULLS FIRST)
), allocated AS (
    SELECT session_id, maj_cat, sum(coalesce(ship_qty, 0) + coalesce(hold_qty, 0)) AS units
    FROM alloc_history
    GROUP BY ALL
), gaps AS (
    SELECT 'R9' AS rule_id, session_id, run_date, maj_cat, 'MAJ_CAT' AS attr_dim, maj_cat AS attr_val,
           coalesce(shipped_before, units, 0) AS lost_qty, 0.6 AS factor,
           CASE WHEN regexp_matches(lower(majcat_error_msg), 'timeout|deadlock') OR majcat_attempts >= 3
                    THEN 'escalate'
                WHEN regexp_matches(lower(majcat_error_msg), 'divide by zero|null|missing') THEN 'manual_force'
                ELSE if(success_rate < 0.5, 'escalate', 'investigate') END AS fix_action
    FROM jobs LEFT JOIN allocated USING (session_id, maj_cat)
    WHERE status_before = 'DONE' AND majcat_status = 'FAILED'
)
FROM ${scored_gaps}
