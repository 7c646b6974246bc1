-- Totals after three weekly refreshes, each replacing the scope that it looks at.
WITH after_second AS (
    FROM ${explain_all_alerts-14} ANTI JOIN ${rule_scopes-7} USING (rule_id, session_id)
    UNION ALL FROM ${explain_all_alerts-7}
), after_third AS (
    FROM after_second ANTI JOIN ${rule_scopes} USING (rule_id, session_id)
    UNION ALL FROM ${explain_all_alerts}
)
SELECT run_date, rule_id, count(*) AS alert_count, sum(lost_qty) AS total_lost_qty, sum(severity) AS total_severity
FROM after_third
GROUP BY ALL
