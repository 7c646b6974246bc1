-- Runs of at least three starved calendar days.
WITH days AS (
    SELECT store, run_date, sum(category_req) AS req, sum(ship_qty) AS ship
    FROM ${store_fill_by_session}
    GROUP BY ALL
    HAVING req > 0 AND ship / req < 0.5
), starts AS (
    SELECT store, run_date AS start_date
    FROM days d
    WHERE NOT EXISTS (FROM days earlier WHERE earlier.store = d.store AND earlier.run_date = d.run_date - 1)
)
SELECT d.store, start_date, max(run_date) AS end_date, count(*) AS day_count, sum(req - ship) AS lost_qty,
       avg(ship / req) AS avg_fill
FROM days d ASOF JOIN starts s ON s.store = d.store AND d.run_date >= s.start_date
GROUP BY ALL
HAVING count(*) >= 3
