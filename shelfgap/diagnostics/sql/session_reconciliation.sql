-- Each session's reported totals next to those of its allocation rows.
SELECT session_id, s.run_date, status, alloc_rows AS reported_rows, majcat_count AS reported_majcats,
       ship_qty_total AS reported_ship_qty, hold_qty_total AS reported_hold_qty,
       count(a.session_id) AS written_rows, count(DISTINCT maj_cat) AS written_majcats,
       coalesce(sum(ship_qty), 0) AS written_ship_qty, coalesce(sum(hold_qty), 0) AS written_hold_qty,
       alloc_rows - count(a.session_id) AS missing_rows
FROM ${silver_sessions} s LEFT JOIN alloc_history a USING (session_id)
GROUP BY session_id, s.run_date, status, alloc_rows, majcat_count, ship_qty_total, hold_qty_total
