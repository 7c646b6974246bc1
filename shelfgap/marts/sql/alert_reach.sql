-- Distinct subjects of the alerts in each trailing span, per rule and for all rules.
SELECT span_days, coalesce(rule_id, 'ALL') AS rule_id, count(DISTINCT store) AS stores,
       count(DISTINCT maj_cat) AS categories, count(DISTINCT gen_art_number) AS articles
FROM alert_history a JOIN (SELECT unnest([1, 7, 30, 90]) AS span_days) ON ${as_of} - run_date BETWEEN 0 AND span_days
GROUP BY GROUPING SETS ((span_days, a.rule_id), (span_days))
HAVING stores + categories + articles > 0
