-- Every category and store cell of the latest alerts.
WITH placed AS (
    SELECT maj_cat, store, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity_bucket) AS weight
    FROM ${mart_alerts_top}
    WHERE maj_cat IS NOT NULL AND store IS NOT NULL
), cells AS (
    SELECT maj_cat, unnest((SELECT list(DISTINCT store) FROM placed)) AS store
    FROM (SELECT DISTINCT maj_cat FROM placed)
)
SELECT maj_cat, store, count(weight) AS alert_count, coalesce(sum(weight), 0)::BIGINT AS score,
       CASE WHEN score >= 10 THEN 'crit' WHEN score >= 5 THEN 'high' WHEN score >= 2 THEN 'med'
            WHEN score >= 1 THEN 'low' ELSE 'none' END AS band
FROM cells LEFT JOIN placed USING (maj_cat, store)
GROUP BY maj_cat, store
