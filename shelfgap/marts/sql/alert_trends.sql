-- The last thirty days of the rollup, oldest first.
SELECT (row_number() OVER (ORDER BY run_date))::INTEGER AS position, *
FROM ${mart_daily_rollup}
WHERE run_date >= ${as_of-30}
