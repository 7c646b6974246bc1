-- Each article's requirement against its shipments, per session.
SELECT session_id, gen_art_number, count(DISTINCT werks) FILTER (is_listing) AS listed_stores,
       coalesce(sum(opt_req), 0) AS required_qty, count(DISTINCT werks) FILTER (shipped > 0) AS served_stores,
       coalesce(sum(shipped), 0) AS ship_qty, coalesce(sum(held), 0) AS hold_qty,
       CASE WHEN NOT bool_or(is_listing) THEN 'unlisted' WHEN bool_and(is_listing) THEN 'unallocated'
            WHEN ship_qty >= required_qty THEN 'filled' WHEN ship_qty > 0 THEN 'short' ELSE 'unshipped' END AS outcome
FROM (
    SELECT session_id, gen_art_number, werks, opt_req, true AS is_listing FROM listing_history
    UNION ALL BY NAME
    SELECT session_id, gen_art_number, werks, ship_qty AS shipped, hold_qty AS held, false AS is_listing
    FROM alloc_history
)
WHERE session_id IS NOT NULL AND gen_art_number IS NOT NULL
GROUP BY session_id, gen_art_number
