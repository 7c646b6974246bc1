-- Rule R10.
WITH starved AS (
    SELECT *, run_date - (count(*) OVER (PARTITION BY store ORDER BY run_date, session_id))::INTEGER AS streak
    FROM ${store_fill_by_session}
    WHERE summed_fill < 0.5
), streaks AS (
    SELECT store, max(session_id) AS session_id, max(run_date) AS run_date, sum(summed_req - ship_qty) AS lost_qty
    FROM starved
    GROUP BY store, streak
    HAVING count(*) >= 3
), gaps AS (
    SELECT 'R10' AS rule_id, streaks.*, 'rerank_store' AS fix_action, r10_priority AS factor, priority AS own_priority
    FROM streaks JOIN ${store_priority_global} USING (store) JOIN ${store_category_priority} USING (store)
)
FROM ${scored_gaps}
