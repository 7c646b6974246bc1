-- Successful sessions of the audit day and the thirty days before.
SELECT session_id, run_date
FROM ${silver_sessions}
WHERE status = 'SUCCESS' AND ${as_of} - run_date BETWEEN 0 AND 30
