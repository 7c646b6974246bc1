-- The true counts that the coverage sketches estimate.
SELECT window_days, maj_cat, count(*) AS row_count, count(DISTINCT gen_art_number) AS articles,
       count(DISTINCT (werks, gen_art_number)) AS store_articles
FROM listing_history
JOIN ${month_sessions} USING (session_id)
JOIN (VALUES (1), (7), (30)) windows (window_days) ON ${as_of} - run_date <= window_days
WHERE maj_cat IS NOT NULL AND werks IS NOT NULL AND gen_art_number IS NOT NULL
GROUP BY ALL
