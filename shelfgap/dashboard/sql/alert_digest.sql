-- Totals of the top 20 and top 500 alerts under every rule and bucket filter.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY run_date DESC, severity_rank) AS place FROM ${mart_alerts_top}
), lists AS (
    SELECT top_n, coalesce(list(DISTINCT rule_id ORDER BY rule_id) FILTER (rule_id IS NOT NULL), []) AS rules_present
    FROM (VALUES (20), (500)) sizes (top_n) LEFT JOIN ordered ON place <= top_n
    GROUP BY top_n
), filters AS (
    SELECT *, unnest(['ALL', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS bucket_filter
    FROM (SELECT *, unnest(['ALL'] || rules_present) AS rule_filter FROM lists)
)
SELECT top_n, rule_filter, bucket_filter, count(alert_id) AS alert_count,
       coalesce(sum(lost_qty), 0) AS total_lost_qty, rules_present
FROM filters
LEFT JOIN ordered
    ON place <= top_n AND rule_filter IN ('ALL', rule_id) AND bucket_filter IN ('ALL', severity_bucket)
GROUP BY ALL
