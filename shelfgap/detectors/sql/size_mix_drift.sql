-- Rule R2.
WITH distances AS (
    SELECT session_id, run_date, store, maj_cat, gen_art_number,
           round(sum(if(e > 0, (s - e) * (s - e) / e, 0)), 9) AS chi,
           sum(greatest(s - e, 0) * sent_total)::DECIMAL(28, 9) AS loss
    FROM ${size_shares}
    WHERE sent_qty > 0
    GROUP BY ALL
), gaps AS (
    SELECT 'R2' AS rule_id, d.*, round(loss, 2)::DOUBLE AS lost_qty, 'SZ' AS attr_dim,
           'dc_redistribute' AS fix_action, 0.7 * coalesce(r2_priority, 0.5) AS factor
    FROM distances d LEFT JOIN ${store_priority_global} p ON p.store = d.store
    WHERE chi > 0.2 AND loss > 0
)
FROM ${scored_gaps}
