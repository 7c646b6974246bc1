-- Rule R4.
WITH binding AS (
    SELECT *,
           count(*) OVER (PARTITION BY session_id, store, maj_cat, attr_dim) AS dim_rows,
           sum(clipped) OVER (PARTITION BY session_id, store, maj_cat, attr_dim) AS dim_units,
           count(*) OVER (PARTITION BY session_id, store, maj_cat, attr_dim, attr_val) AS value_rows,
           sum(clipped) OVER (PARTITION BY session_id, store, maj_cat, attr_dim, attr_val) AS value_units,
           sum(clipped) OVER (PARTITION BY session_id, store, maj_cat, attr_dim, gen_art_number) AS article_units
    FROM ${listing_caps}
    WHERE clipped > 0 AND attr_dim <> 'FIT' AND store IS NOT NULL
), winners AS (
    FROM binding
    QUALIFY rank() OVER (PARTITION BY session_id, store, maj_cat ORDER BY -dim_rows, -dim_units, attr_dim) = 1
), gaps AS (
    SELECT 'R4' AS rule_id, session_id, run_date, store, maj_cat, attr_dim, 'lift_cap' AS fix_action,
           0.9 * coalesce(r4_priority, 0.5) AS factor,
           first(attr_val ORDER BY -value_units, -value_rows, attr_val NULLS LAST) AS attr_val,
           first(gen_art_number ORDER BY -article_units, gen_art_number NULLS LAST) AS gen_art_number,
           sum(clipped) AS lost_qty
    FROM winners LEFT JOIN ${store_priority_session} USING (session_id, store, maj_cat)
    GROUP BY ALL
)
FROM ${scored_gaps}
