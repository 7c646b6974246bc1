-- Every allocation row with its session's run date.
SELECT a.*, s.run_date, NULL::VARCHAR AS ssn
FROM alloc_history a
LEFT JOIN ${silver_sessions} s ON s.session_id = a.session_id
