-- Blocked observations of a store and article that directly follow an OK one.
WITH observations AS (
    SELECT werks AS store, gen_art_number, session_id, started_at, make_timestamp(started_at // 1000)::DATE AS run_date,
           arg_min(elig_reason, list_position(['NO_DEMAND', 'NO_STOCK', 'NOT_LISTED', 'OK'], elig_reason)) AS reason
    FROM ${listing_eligibility} JOIN listing_sessions USING (session_id)
    WHERE status = 'SUCCESS' AND run_date <= ${as_of} AND werks IS NOT NULL AND gen_art_number IS NOT NULL
    GROUP BY ALL
)
SELECT store, gen_art_number, session_id, run_date, reason AS elig_reason,
       lag(session_id) OVER history AS prev_session_id,
       (run_date - lag(run_date) OVER history)::INTEGER AS days_between
FROM observations
WINDOW history AS (PARTITION BY store, gen_art_number ORDER BY started_at, session_id)
QUALIFY reason <> 'OK' AND lag(reason) OVER history = 'OK'
