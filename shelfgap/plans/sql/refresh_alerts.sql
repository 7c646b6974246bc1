-- What a refresh keeps, removes and inserts when it starts from the alert history.
WITH fates AS (
    SELECT a.rule_id, if(s.session_id IS NULL, 'kept', 'removed') AS fate, lost_qty, severity
    FROM alert_history a LEFT JOIN ${rule_scopes} s ON s.rule_id = a.rule_id AND s.session_id = a.session_id
    UNION ALL
    SELECT rule_id, 'inserted', lost_qty, severity FROM ${explain_all_alerts}
)
SELECT rule_id, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'inserted') AS inserted,
       coalesce(sum(lost_qty) FILTER (fate <> 'removed'), 0) AS total_lost_qty,
       coalesce(sum(severity) FILTER (fate <> 'removed'), 0) AS total_severity
FROM fates
GROUP BY rule_id
