-- The latest day and the last week's coverage of each dated table.
SELECT table_name, max(day) FILTER (day <= ${as_of}) AS latest_day, (${as_of} - latest_day)::INTEGER AS days_behind,
       count(DISTINCT day) FILTER (day BETWEEN ${as_of-7} AND ${as_of}) AS recent_days,
       count(*) FILTER (day BETWEEN ${as_of-7} AND ${as_of}) AS recent_rows,
       count(*) - count(day) AS undated_rows, count(*) FILTER (day > ${as_of}) AS future_rows
FROM (SELECT table_name, make_timestamp(nanos // 1000)::DATE AS day FROM ${source_times})
WHERE table_name NOT IN ('alloc_history', 'size_plan', 'store_master', 'product_master')
GROUP BY table_name
