-- The last successful session up to the audit day.
SELECT session_id, make_timestamp(started_at // 1000)::DATE AS run_date
FROM listing_sessions
WHERE status = 'SUCCESS' AND run_date <= ${as_of}
ORDER BY started_at DESC, session_id
LIMIT 1
