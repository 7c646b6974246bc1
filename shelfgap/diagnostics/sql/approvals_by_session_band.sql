-- Despatch lines approved around each session's start.
SELECT s.session_id, count(approved_at) AS line_count, coalesce(sum(qty), 0)::BIGINT AS total_qty,
       count(DISTINCT st_cd) AS store_count,
       count(*) FILTER (p.session_id = s.session_id) AS own_lines,
       count(*) FILTER (p.session_id <> s.session_id) AS other_lines,
       count(approved_at) - count(p.session_id) AS unlabelled_lines
FROM ${silver_sessions} s
LEFT JOIN ${silver_pending} p ON approved_at BETWEEN started_at - INTERVAL 1 HOUR AND started_at + INTERVAL 6 HOUR
GROUP BY s.session_id
