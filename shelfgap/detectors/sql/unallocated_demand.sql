-- Rule R1.
WITH gaps AS (
    SELECT 'R1' AS rule_id, u.session_id, run_date, u.store, u.maj_cat, sample_article AS gen_art_number,
           greatest(mj_req - shipped_qty, 0) AS lost_qty,
           CASE detected_pattern WHEN 'NO_ALLOC_ROW' THEN 'investigate' WHEN 'ALL_SKIPPED' THEN 'manual_force'
                ELSE if(2 * lost_qty >= mj_req, 'dc_redistribute', 'lift_cap') END AS fix_action,
           coalesce(r1_priority, 0.5) AS factor
    FROM ${unmet_requirements} u
    LEFT JOIN ${store_priority_session} p
        ON p.session_id = u.session_id AND p.store = u.store AND p.maj_cat IS NOT DISTINCT FROM u.maj_cat
)
FROM ${scored_gaps}
