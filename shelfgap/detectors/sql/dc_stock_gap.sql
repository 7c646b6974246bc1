-- Rule R5.
WITH needs AS (
    SELECT session_id, run_date, werks AS store, rdc, maj_cat, gen_art_number,
           max(coalesce(mj_req_no_exc, mj_req)) AS req, max(st_rank) AS store_rank
    FROM listing_history JOIN ${week_sessions} USING (session_id)
    WHERE coalesce(mj_req_no_exc, mj_req) > 0 AND rdc IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT n.*, sum(if(s.rdc = n.rdc, stk_qty_total, 0)) AS own, sum(stk_qty_total) AS network,
           bool_or(s.rdc IS NOT NULL AND stk_qty_total > 0) AS somewhere
    FROM needs n JOIN ${silver_dc_stock} s ON s.gen_art_number = n.gen_art_number
    GROUP BY ALL
), gaps AS (
    SELECT 'R5' AS rule_id, *, 'RDC' AS attr_dim, rdc AS attr_val, req - own AS lost_qty,
           'dc_redistribute' AS fix_action, 0.8 * if(store_rank <> 0, least(1, 1 / store_rank), 0.5) AS factor
    FROM compared
    WHERE own < req AND network > own AND somewhere
)
FROM ${scored_gaps}
