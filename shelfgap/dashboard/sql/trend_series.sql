-- Thirty days of counts and lost units with a column per rule.
WITH axis AS (
    SELECT ${as_of} - age::INTEGER AS run_date, unnest(['count', 'lost_qty']) AS metric FROM range(30) days (age)
), points AS (
    SELECT run_date, metric, rule_id, if(metric = 'count', 1, lost_qty) AS amount
    FROM axis LEFT JOIN alert_history USING (run_date)
), wide AS (
    PIVOT points
    ON rule_id IN ('R1' AS r1, 'R2' AS r2, 'R3' AS r3, 'R4' AS r4, 'R5' AS r5, 'R7' AS r7, 'R8' AS r8,
                   'R9' AS r9, 'R10' AS r10)
    USING sum(amount)
)
SELECT run_date, metric, coalesce(COLUMNS('^r\d+$'), 0) AS '\0' FROM wide
