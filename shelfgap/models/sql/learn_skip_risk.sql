-- The cases that are scored, with their true outcome.
SELECT session_id, werks, gen_art_number, max(if(alloc_status = 'SKIPPED', 1, 0)) AS skipped
FROM alloc_history
SEMI JOIN listing_history USING (session_id, werks, gen_art_number)
SEMI JOIN ${week_sessions} USING (session_id)
GROUP BY ALL
