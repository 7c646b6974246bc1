-- Alerts and severity per rule, overall and in the last two days.
SELECT rule_id, count(*) AS alert_count, sum(severity) AS severity_sum,
       count(*) FILTER (run_date IN (${as_of-1}, ${as_of})) AS recent_count,
       sum(severity) FILTER (run_date IN (${as_of-1}, ${as_of})) AS recent_severity_sum,
       max(run_date) AS latest_run_date, max(max(run_date)) OVER () AS table_latest_run_date
FROM alert_history
GROUP BY rule_id
