-- The requirement-weighted mean category priority of each store.
SELECT werks AS store,
       sum(coalesce(mj_req, 0)) AS total_weight,
       coalesce(sum(mj_req * coalesce(c.priority, 0.5)) / nullif(sum(mj_req), 0), 0.5) AS priority
FROM listing_history l
LEFT JOIN ${category_priority} c ON c.rule_id = 'R10' AND c.maj_cat = l.maj_cat
WHERE werks IS NOT NULL
GROUP BY werks
