-- The raw rows behind the week's hundred worst article alerts, without their JSON.
WITH worst AS (
    SELECT alert_id, session_id, store, gen_art_number
    FROM alert_history
    WHERE run_date BETWEEN ${as_of-7} AND ${as_of}
      AND session_id IS NOT NULL AND store IS NOT NULL AND gen_art_number IS NOT NULL AND severity IS NOT NULL
    ORDER BY severity DESC, alert_id
    LIMIT 100
), raw_rows AS (
    SELECT session_id, werks AS store, gen_art_number, 'alloc' AS side, var_art, alloc_qty AS qty FROM alloc_history
    UNION ALL
    SELECT session_id, werks, gen_art_number, 'listing', NULL, opt_req FROM listing_history
)
SELECT worst.*, coalesce(side, 'none') AS side, var_art, qty
FROM worst LEFT JOIN raw_rows USING (session_id, store, gen_art_number)
