-- The held share, and the action it calls for, per known session and category.
SELECT session_id, maj_cat, run_date, ship AS ship_qty, held AS hold_qty,
       if(ship + held > 0, held / (ship + held), NULL) AS hold_ratio,
       CASE WHEN hold_ratio >= 0.7 THEN 'escalate' WHEN hold_ratio >= 0.5 THEN 'dc_redistribute'
            WHEN hold_ratio > 0.3 THEN 'lift_cap' END AS fix_action
FROM (
    SELECT session_id, maj_cat, run_date, coalesce(sum(ship_qty), 0) AS ship, coalesce(sum(hold_qty), 0) AS held
    FROM alloc_history JOIN ${silver_sessions} USING (session_id)
    WHERE maj_cat IS NOT NULL
    GROUP BY ALL
)
