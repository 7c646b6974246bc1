-- Job outcomes per category over each day and the seven before.
WITH jobs AS (FROM ${silver_session_majcat} WHERE run_date <= ${as_of})
SELECT d.maj_cat, d.run_date, count(*) AS runs, count(*) FILTER (majcat_status = 'DONE') AS done,
       count(*) FILTER (majcat_status = 'FAILED') AS failed, done / runs AS success_rate
FROM (SELECT DISTINCT maj_cat, run_date FROM jobs) d
JOIN jobs j ON j.maj_cat = d.maj_cat AND d.run_date - j.run_date BETWEEN 0 AND 7
GROUP BY d.maj_cat, d.run_date
