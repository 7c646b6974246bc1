-- Lost units per rule in the last seven days against the seven before.
WITH weeks AS (
    SELECT rule_id,
           coalesce(sum(lost_qty) FILTER (run_date >= ${as_of-6}), 0) AS this_week,
           coalesce(sum(lost_qty) FILTER (run_date BETWEEN ${as_of-13} AND ${as_of-7}), 0) AS last_week,
           this_week - last_week AS delta
    FROM alert_history
    WHERE run_date BETWEEN ${as_of-29} AND ${as_of}
    GROUP BY rule_id
)
SELECT *, CASE WHEN last_week <> 0 THEN 100 * delta / last_week WHEN this_week > 0 THEN 100 ELSE 0 END AS pct,
       (row_number() OVER (ORDER BY delta DESC, rule_id))::INTEGER AS position
FROM weeks
