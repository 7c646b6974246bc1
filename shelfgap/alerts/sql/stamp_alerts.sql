-- How often each alert's finding is stored, and under which id first.
SELECT alert_id, count(*) OVER finding AS copies, min(alert_id) OVER finding AS first_alert_id,
       ${as_of} + INTERVAL 12 HOUR AS created_at
FROM alert_history
WINDOW finding AS (
    PARTITION BY rule_id, session_id, run_date, store, maj_cat, gen_art_number, var_art, attr_dim, attr_val)
