-- Allocator runs with decoded times.
SELECT session_id,
       make_timestamp(s.started_at // 1000) AS started_at,
       make_timestamp(completed_at // 1000) AS finished_at,
       make_timestamp(s.started_at // 1000)::DATE AS run_date,
       hour(make_timestamp(s.started_at // 1000))::INTEGER AS run_hour,
       status, allocation_mode, majcat_count, alloc_rows, ship_qty_total, hold_qty_total,
       NULL::BIGINT AS failed_majcats,
       NULL::VARCHAR AS parked_status
FROM listing_sessions s
