-- Ninety days of figures per day and rule.
SELECT run_date, rule_id, count(*) AS alert_count,
       coalesce(sum(lost_qty), 0) AS total_lost_qty, coalesce(sum(severity), 0) AS total_severity,
       quantile_cont(severity, 0.9) AS p90_severity,
       count(DISTINCT store) AS distinct_stores, count(DISTINCT maj_cat) AS distinct_majcats
FROM alert_history
WHERE run_date BETWEEN ${as_of-90} AND ${as_of}
GROUP BY ALL
