-- The latest two days' alerts with details, rank and bucket.
SELECT a.*, store_name, store_zone, store_state, gen_art_desc, prod_maj_cat, prod_mrp, prod_ssn,
       (${as_of} - run_date)::INTEGER AS days_since,
       row_number() OVER (ORDER BY severity DESC NULLS LAST, run_date DESC, alert_id) AS severity_rank,
       if(severity > 5000, 'CRITICAL', if(severity > 1000, 'HIGH', if(severity > 100, 'MEDIUM', 'LOW')))
           AS severity_bucket
FROM (FROM alert_history WHERE run_date <= ${as_of} QUALIFY max(run_date) OVER () - run_date <= 1) a
LEFT JOIN ${store_details} s ON s.store = a.store
LEFT JOIN ${article_details} p ON p.gen_art_number = a.gen_art_number
