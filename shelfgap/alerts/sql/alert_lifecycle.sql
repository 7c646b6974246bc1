-- Findings that are new, persist or have cleared from one alert day to the next.
WITH open_findings AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY run_date) AS day_no, run_date, rule_id,
           to_json([store, maj_cat, gen_art_number::VARCHAR, attr_dim]) AS finding
    FROM alert_history
    WHERE run_date <= ${as_of}
), changes AS (
    FROM (SELECT day_no, rule_id, finding, true AS today FROM open_findings)
    FULL JOIN (SELECT day_no + 1 AS day_no, rule_id, finding, true AS earlier FROM open_findings)
        USING (day_no, rule_id, finding)
)
SELECT run_date, rule_id,
       count(*) FILTER (earlier IS NULL) AS new_count,
       count(*) FILTER (today AND earlier) AS persisting_count,
       count(*) FILTER (today IS NULL) AS cleared_count
FROM changes JOIN (SELECT DISTINCT day_no, run_date FROM open_findings) USING (day_no)
GROUP BY ALL
