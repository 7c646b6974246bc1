-- Rows of the three fact tables per verdict.
WITH facts AS (
    SELECT 'listing_history' AS table_name, session_id, werks AS store, gen_art_number,
           row_number() OVER (PARTITION BY t) AS nth
    FROM listing_history t
    UNION ALL
    SELECT 'alloc_history', session_id, werks, gen_art_number, row_number() OVER (PARTITION BY t) FROM alloc_history t
    UNION ALL
    SELECT 'pending_allocs', session_id, st_cd, gen_art_number, row_number() OVER (PARTITION BY t) FROM pending_allocs t
), rated AS (
    SELECT table_name, nth,
           CASE WHEN store IS NULL OR gen_art_number IS NULL OR session_id IS NULL AND table_name <> 'pending_allocs'
                    THEN 'null_key'
                WHEN session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM listing_sessions)
                    THEN 'unknown_session'
                WHEN (store IN (SELECT st_cd FROM store_master)) IS NOT TRUE THEN 'unknown_store'
                WHEN (gen_art_number IN (SELECT gen_art_number FROM product_master)) IS NOT TRUE THEN 'unknown_article'
                ELSE if(nth > 1, 'repeated', 'ok') END AS verdict
    FROM facts
), report AS (
    SELECT table_name,
           unnest(['null_key', 'unknown_session', 'unknown_store', 'unknown_article', 'repeated', 'ok']) AS verdict
    FROM (VALUES ('listing_history'), ('alloc_history'), ('pending_allocs')) audited (table_name)
)
SELECT table_name, verdict, count(nth) AS row_count
FROM report LEFT JOIN rated USING (table_name, verdict)
GROUP BY ALL
