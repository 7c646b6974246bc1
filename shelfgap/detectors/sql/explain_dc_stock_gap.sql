-- The article and the stock behind each alert of rule R5.
WITH needs AS (
    SELECT session_id, werks, rdc, maj_cat, gen_art_number, max(gen_art_desc) AS gen_art_desc,
           max(coalesce(mj_req_no_exc, mj_req)) AS req_qty, max(st_rank) AS st_rank
    FROM listing_history
    WHERE coalesce(mj_req_no_exc, mj_req) > 0
    GROUP BY ALL
)
SELECT a.session_id, a.run_date, a.store, n.rdc, a.maj_cat, a.gen_art_number, n.gen_art_desc, req_qty, st_rank,
       sum(if(s.rdc = n.rdc, stk_qty_total, 0)) AS rdc_stk_qty,
       sum(if(s.rdc = n.rdc, hold_qty_total, 0)) AS rdc_hold_qty,
       sum(if(s.rdc = n.rdc, var_art_count, 0))::BIGINT AS var_count_at_rdc,
       sum(stk_qty_total) AS net_stk_qty, count(s.rdc) FILTER (stk_qty_total > 0) AS rdc_with_stk, a.lost_qty,
       if(sum(if(s.rdc = n.rdc, stk_qty_total, 0)) = 0, 'RDC_ZERO_STOCK', 'RDC_PARTIAL_STOCK') AS inferred_reason,
       a.severity
FROM ${dc_stock_gap} a
JOIN needs n ON n.session_id = a.session_id AND n.rdc = a.attr_val AND n.gen_art_number = a.gen_art_number
    AND n.werks IS NOT DISTINCT FROM a.store AND n.maj_cat IS NOT DISTINCT FROM a.maj_cat
JOIN ${silver_dc_stock} s ON s.gen_art_number = a.gen_art_number
GROUP BY ALL
