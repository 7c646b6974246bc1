-- Allocated lines without a listing row.
WITH orphans AS (
    SELECT session_id, werks, gen_art_number, count(*) AS alloc_rows, coalesce(sum(ship_qty), 0) AS ship_qty
    FROM alloc_history ANTI JOIN listing_history USING (session_id, werks, gen_art_number)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN session_id IS NULL OR werks IS NULL OR gen_art_number IS NULL THEN 'null_key'
            WHEN EXISTS (FROM listing_history l WHERE l.session_id = o.session_id AND l.werks = o.werks)
                THEN 'article_not_listed'
            ELSE 'store_not_listed' END AS kind
FROM orphans o
