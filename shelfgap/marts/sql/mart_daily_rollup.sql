-- The daily figures with a column group per rule, and totals.
WITH kpis AS ${rule_daily_kpis},
wide AS (
    PIVOT kpis
    ON rule_id IN ('R1' AS r1, 'R2' AS r2, 'R3' AS r3, 'R4' AS r4, 'R5' AS r5, 'R7' AS r7, 'R8' AS r8,
                   'R9' AS r9, 'R10' AS r10)
    USING max(alert_count) AS alert_count, max(total_lost_qty) AS total_lost_qty,
          max(total_severity) AS total_severity, max(p90_severity) AS p90_severity,
          max(distinct_stores) AS distinct_stores, max(distinct_majcats) AS distinct_majcats
    GROUP BY run_date
), overall AS (
    SELECT run_date, sum(alert_count)::BIGINT AS all_alert_count, sum(total_lost_qty) AS all_total_lost_qty,
           sum(total_severity) AS all_total_severity, max(p90_severity) AS all_p90_severity_max,
           sum(distinct_stores)::BIGINT AS all_distinct_stores_sum,
           sum(distinct_majcats)::BIGINT AS all_distinct_majcats_sum
    FROM kpis
    GROUP BY run_date
)
SELECT run_date, coalesce(COLUMNS('^r\d+_(alert|total|distinct)_.*'), 0) AS '\0', COLUMNS('^r\d+_p90|^all_')
FROM wide JOIN overall USING (run_date)
