-- Sessions with the jobs created from an hour before to six hours after their start.
SELECT s.session_id, s.started_at, run_date, run_hour, s.status AS session_status, s.allocation_mode,
       maj_cat, batch_id,
       q.status AS majcat_status, error_msg AS majcat_error_msg, ship_qty AS majcat_ship_qty,
       hold_qty AS majcat_hold_qty, rows_affected AS majcat_rows_affected, attempts AS majcat_attempts,
       duration_sec AS majcat_duration_sec, opt_count AS majcat_opt_count,
       make_timestamp(created_at // 1000) AS majcat_created_at,
       make_timestamp(picked_at // 1000) AS majcat_picked_at,
       make_timestamp(completed_at // 1000) AS majcat_completed_at,
       worker_id AS majcat_worker_id
FROM ${silver_sessions} s
LEFT JOIN majcat_queue q ON created_at // 1000 - epoch_us(s.started_at) BETWEEN -3600000000 AND 21600000000
