-- Stores drawing on their centre's stock in rank order, in the latest successful session.
WITH needs AS (
    SELECT rdc, gen_art_number, werks AS store, max(st_rank) AS st_rank, max(opt_req) AS need
    FROM listing_history SEMI JOIN ${latest_session} USING (session_id)
    WHERE opt_req > 0 AND rdc IS NOT NULL AND gen_art_number IS NOT NULL AND werks IS NOT NULL
    GROUP BY ALL
)
SELECT needs.*, if(units > 0, units, 0) AS dc_qty, row_number() OVER line AS queue_position,
       least(dc_qty, sum(need) OVER line) - least(dc_qty, sum(need) OVER line - need) AS covered_qty,
       need - covered_qty AS short_qty
FROM needs LEFT JOIN ${latest_stock} USING (rdc, gen_art_number)
WINDOW line AS (PARTITION BY rdc, gen_art_number ORDER BY st_rank NULLS LAST, store)
