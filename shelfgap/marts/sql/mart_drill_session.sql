-- Two weeks of alerts at the drill grain, with listing context and subtotals.
WITH grouped AS (
    SELECT session_id, store, maj_cat, gen_art_number, count(*) AS alert_count,
           coalesce(sum(severity), 0) AS total_severity, coalesce(sum(lost_qty), 0) AS total_lost_qty,
           max(severity) AS max_severity, string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rules_fired,
           max(run_date) AS last_run_date
    FROM alert_history
    WHERE session_id IS NOT NULL AND run_date BETWEEN ${as_of-14} AND ${as_of}
    GROUP BY ALL
), context AS (
    SELECT session_id, store, maj_cat, gen_art_number,
           max(COLUMNS(* EXCLUDE (session_id, store, maj_cat, gen_art_number)))
    FROM (
        SELECT session_id, werks AS store, maj_cat, gen_art_number, gen_art_desc, clr, mj_req, mj_mbq, mj_disp_q,
               mj_stk_ttl, mj_opt_cnt, mj_cont, stk_ttl AS art_stk_ttl, str AS art_str, opt_req, opt_mbq,
               per_opt_sale, elig_flag, replace(elig_reason, 'OK', '') AS elig_reason, listing, is_new, opt_type,
               age, excess_stk, art_excess
        FROM ${listing_eligibility}
    )
    GROUP BY ALL
)
SELECT * REPLACE (if(elig_reason = '', 'OK', elig_reason) AS elig_reason),
       (sum(alert_count) OVER spot)::BIGINT AS smc_alert_count,
       sum(total_severity) OVER spot AS smc_total_severity,
       sum(total_lost_qty) OVER spot AS smc_total_lost_qty,
       (sum(alert_count) OVER run)::BIGINT AS sess_alert_count,
       sum(total_severity) OVER run AS sess_total_severity,
       sum(total_lost_qty) OVER run AS sess_total_lost_qty
FROM grouped
LEFT JOIN context USING (session_id, store, maj_cat, gen_art_number)
LEFT JOIN ${store_details} USING (store)
WINDOW spot AS (PARTITION BY session_id, store, maj_cat), run AS (PARTITION BY session_id)
