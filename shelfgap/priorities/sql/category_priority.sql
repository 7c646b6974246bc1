-- Each category's share of thirty days' shipments, as each rule counts them.
WITH recent AS (
    SELECT session_id, werks, gen_art_number, maj_cat, coalesce(ship_qty, 0) AS units, status = 'SUCCESS' AS good
    FROM alloc_history
    JOIN ${silver_sessions} USING (session_id)
    WHERE ${as_of} - run_date BETWEEN 0 AND 30
), counted AS (
    SELECT unnest(['R2', 'R4', 'R9']) AS rule_id, maj_cat, units FROM recent
    UNION ALL
    SELECT 'R3', maj_cat, units FROM recent WHERE units > 0
    UNION ALL
    SELECT unnest(['R5', 'R7']), maj_cat, units FROM recent WHERE good
    UNION ALL
    SELECT 'R1', l.maj_cat, units
    FROM recent
    JOIN (SELECT DISTINCT session_id, werks, gen_art_number, maj_cat FROM listing_history) l
        USING (session_id, werks, gen_art_number)
    WHERE good
    UNION ALL
    SELECT 'R10', l.maj_cat, units
    FROM recent
    JOIN (SELECT DISTINCT session_id, gen_art_number, maj_cat FROM listing_history) l
        USING (session_id, gen_art_number)
    WHERE good
), shipped AS (
    SELECT rule_id, maj_cat, sum(units) AS ship_qty, sum(sum(units)) OVER (PARTITION BY rule_id) AS whole
    FROM counted
    WHERE maj_cat IS NOT NULL OR rule_id IN ('R1', 'R4', 'R5')
    GROUP BY rule_id, maj_cat
)
SELECT rule_id, maj_cat, ship_qty,
       CASE WHEN whole = 0 AND rule_id = 'R9' THEN 0
            WHEN whole = 0 OR whole < 0 AND rule_id = 'R2' THEN 0.5
            ELSE ship_qty / whole END AS priority
FROM shipped
WHERE maj_cat IS NOT NULL
