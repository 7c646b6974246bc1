-- Both sides of every session, store and article that has an alert or a despatch line.
WITH leaves AS (
    SELECT session_id, store AS werks, gen_art_number FROM alert_history
    UNION SELECT session_id, st_cd, gen_art_number FROM pending_allocs
), listed AS (
    SELECT session_id, werks, gen_art_number, count(*) AS listings, max(opt_req) AS req
    FROM listing_history GROUP BY ALL
), sent AS (
    SELECT session_id, werks, gen_art_number, count(*) AS allocations, sum(coalesce(alloc_qty, 0)) AS allocated
    FROM alloc_history GROUP BY ALL
)
SELECT session_id, werks AS store, gen_art_number,
       ['none', 'listing_only', 'alloc_only', 'both'][1 + if(listings > 0, 1, 0) + if(allocations > 0, 2, 0)] AS found,
       coalesce(listings, 0) AS listing_rows, coalesce(allocations, 0) AS alloc_rows, req, allocated
FROM leaves
LEFT JOIN listed USING (session_id, werks, gen_art_number)
LEFT JOIN sent USING (session_id, werks, gen_art_number)
WHERE session_id IS NOT NULL AND werks IS NOT NULL AND gen_art_number IS NOT NULL
