-- What each layer holds after a bootstrap.
WITH findings AS MATERIALIZED ${explain_all_alerts}
SELECT 'bronze' AS layer, table_name AS name, target_rows AS row_count, NULL::DOUBLE AS total_lost_qty
FROM ${replicate_full}
UNION ALL
SELECT 'alerts', rule_id, count(session_id), coalesce(sum(lost_qty), 0)
FROM (SELECT unnest(['R1', 'R2', 'R3', 'R4', 'R5', 'R7', 'R8', 'R9', 'R10']) AS rule_id)
LEFT JOIN findings USING (rule_id)
GROUP BY rule_id
UNION ALL
SELECT 'mart', 'mart_alerts_top', count(*), NULL
FROM findings
WHERE run_date + 1 >= (SELECT max(run_date) FROM findings)
UNION ALL
SELECT 'mart', 'mart_daily_rollup', count(DISTINCT run_date), NULL FROM findings
UNION ALL
SELECT 'mart', 'mart_drill_session', count(DISTINCT (session_id, store, maj_cat, gen_art_number)), NULL
FROM findings
WHERE run_date >= ${as_of-14}
