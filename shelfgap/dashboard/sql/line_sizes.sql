-- Every listed line once per allocated size, with its share of the requirement.
WITH lines AS (
    SELECT session_id, werks, maj_cat, gen_art_number, coalesce(max(opt_req), 0) AS line_req,
           [min(merge_rng_seg), min(rng_seg), min(m_yarn_02), min(weave_2), min(fab), min(clr), min(m_vnd_cd),
            min(fit)] AS combos
    FROM listing_history
    WHERE werks IS NOT NULL AND maj_cat IS NOT NULL AND gen_art_number IS NOT NULL
    GROUP BY session_id, werks, maj_cat, gen_art_number
)
SELECT session_id, l.maj_cat, sz, werks AS store, gen_art_number, combos,
       line_req / count(*) OVER (PARTITION BY session_id, werks, l.maj_cat, gen_art_number) AS req,
       coalesce(sum(alloc_qty), 0) AS allocated, coalesce(sum(ship_qty), 0) AS shipped,
       coalesce(sum(hold_qty), 0) AS hold
FROM lines l LEFT JOIN alloc_history USING (session_id, werks, gen_art_number)
GROUP BY session_id, l.maj_cat, sz, werks, gen_art_number, combos, line_req
