-- Requirement, shipments and fill rates per session and store over thirty days.
WITH required AS (
    SELECT session_id, werks, sum(summed) AS summed, sum(highest) AS once
    FROM (
        SELECT session_id, werks, sum(mj_req) AS summed, max(mj_req) AS highest
        FROM listing_history
        GROUP BY session_id, werks, maj_cat
    )
    GROUP BY ALL
), sent AS (
    SELECT session_id, werks, sum(ship_qty) AS shipped, sum(hold_qty) AS held FROM alloc_history GROUP BY ALL
)
SELECT session_id, werks AS store, run_date, coalesce(summed, 0) AS summed_req, coalesce(once, 0) AS category_req,
       coalesce(shipped, 0) AS ship_qty, coalesce(held, 0) AS hold_qty,
       if(summed > 0, ship_qty / summed, NULL) AS summed_fill, if(once > 0, ship_qty / once, NULL) AS category_fill
FROM required FULL JOIN sent USING (session_id, werks) JOIN ${month_sessions} USING (session_id)
WHERE werks IS NOT NULL
