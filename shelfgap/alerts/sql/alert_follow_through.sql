-- Each alert against every despatch line approved in the day after it.
SELECT alert_id, rule_id, lost_qty, count(p.approved_at) AS line_count, coalesce(sum(qty), 0)::BIGINT AS approved_qty,
       coalesce(sum(qty) FILTER (p.session_id IS NULL), 0)::BIGINT AS manual_qty, min(approved) AS first_approved_at,
       if(line_count = 0, 'none', if(approved_qty >= coalesce(lost_qty, 0), 'covered', 'partial')) AS outcome
FROM alert_history a
LEFT JOIN (SELECT *, make_timestamp(approved_at // 1000) AS approved FROM pending_allocs) p
    ON approved > created_at AND approved <= created_at + INTERVAL 24 HOURS
    AND (a.store IS NULL OR a.store = p.st_cd) AND (a.maj_cat IS NULL OR a.maj_cat = p.maj_cat)
    AND (rule_id NOT IN ('R2', 'R5') OR a.gen_art_number IS NULL OR a.gen_art_number = p.gen_art_number)
GROUP BY alert_id, rule_id, lost_qty
