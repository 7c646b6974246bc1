-- Failed jobs per category and cause.
SELECT maj_cat,
       CASE WHEN regexp_matches(lower(error_msg), 'timeout|timed out') THEN 'timeout'
            WHEN regexp_matches(lower(error_msg), 'deadlock') THEN 'deadlock'
            WHEN regexp_matches(lower(error_msg), 'divide by zero|division by zero') THEN 'calc_error'
            WHEN regexp_matches(lower(error_msg), 'null|missing') THEN 'data_gap'
            WHEN regexp_matches(lower(error_msg), 'lock|blocked') THEN 'contention'
            WHEN attempts >= 3 THEN 'persistent'
            ELSE if(error_msg IS NULL, 'no_message', 'other') END AS cause,
       count(*) AS failures, coalesce(sum(duration_sec), 0) AS lost_seconds,
       make_timestamp(max(created_at) // 1000) AS last_created_at, min(error_msg)[1:120] AS sample_message
FROM majcat_queue
WHERE status = 'FAILED'
GROUP BY maj_cat, cause
