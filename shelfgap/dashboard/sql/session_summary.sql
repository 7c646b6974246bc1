-- Every session with the totals of its stored alerts.
SELECT session_id, s.run_date, status, count(alert_id) AS alert_count, count(DISTINCT rule_id) AS rule_count,
       count(DISTINCT store) AS store_count, coalesce(sum(lost_qty), 0) AS total_lost_qty
FROM ${silver_sessions} s LEFT JOIN alert_history USING (session_id)
GROUP BY ALL
