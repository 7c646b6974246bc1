-- Pairs of rules that fire on the same session, store and category.
WITH spots AS (
    SELECT session_id, store, maj_cat, rule_id, coalesce(sum(lost_qty), 0) AS lost,
           count(*) OVER (PARTITION BY rule_id) AS rule_spots
    FROM alert_history
    WHERE session_id IS NOT NULL AND store IS NOT NULL AND maj_cat IS NOT NULL
    GROUP BY session_id, store, maj_cat, rule_id
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.rule_spots AS spots_a, b.rule_spots AS spots_b,
       count(*) AS shared_spots,
       count(*) / (a.rule_spots + b.rule_spots - count(*)) AS jaccard,
       sum(least(a.lost, b.lost)) AS shared_lost_qty
FROM spots a JOIN spots b USING (session_id, store, maj_cat)
WHERE a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.rule_spots, b.rule_spots
