-- Store and category requirements with an eligible article that were not met.
WITH listed AS (
    SELECT *, mj_req > 0 AND stk_ttl > 0 AND listing <> 0 AS eligible
    FROM listing_history JOIN ${week_sessions} USING (session_id)
), wanted AS (
    SELECT session_id, run_date, werks, maj_cat, max(mj_req) AS mj_req, max(st_rank) AS st_rank,
           count(*) FILTER (eligible) AS elig_gen_art_count, count(*) AS total_gen_art_count,
           max(gen_art_number) FILTER (eligible) AS sample_article
    FROM listed
    GROUP BY ALL
), decided AS (
    SELECT session_id, werks, l.maj_cat, ship_qty, alloc_qty, alloc_status, 1 AS present
    FROM alloc_history
    JOIN (SELECT DISTINCT session_id, werks, maj_cat, gen_art_number FROM listed) l
        USING (session_id, werks, gen_art_number)
), compared AS (
    SELECT wanted.*,
           coalesce(sum(ship_qty), 0) AS shipped_qty, coalesce(sum(alloc_qty), 0) AS alloc_qty_total,
           count(*) FILTER (alloc_status IN ('ALLOCATED', 'PARTIAL')) AS alloc_rows_ok,
           count(*) FILTER (alloc_status = 'SKIPPED') AS alloc_rows_skipped,
           count(present) AS alloc_rows_total
    FROM wanted LEFT JOIN decided USING (session_id, werks, maj_cat)
    WHERE elig_gen_art_count > 0
    GROUP BY ALL
)
SELECT * RENAME (werks AS store),
       if(alloc_rows_total = 0, 'NO_ALLOC_ROW',
          if(alloc_rows_ok = 0 AND alloc_rows_skipped > 0, 'ALL_SKIPPED', 'PARTIAL_UNDERFILL')) AS detected_pattern
FROM compared
WHERE detected_pattern <> 'PARTIAL_UNDERFILL' OR shipped_qty < mj_req
