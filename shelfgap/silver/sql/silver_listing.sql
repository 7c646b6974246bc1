-- Every listing row with decoded times, blank fit columns, and store and article details.
SELECT l.* EXCLUDE (elig_flag, elig_reason) REPLACE (
           make_timestamp(parked_at // 1000) AS parked_at, make_timestamp(approved_at // 1000) AS approved_at,
           NULL::VARCHAR AS fit, NULL::DOUBLE AS fit_stk_ttl, NULL::DOUBLE AS fit_str, NULL::DOUBLE AS fit_cont,
           NULL::DOUBLE AS fit_mbq, NULL::BIGINT AS fit_opt_cnt, NULL::DOUBLE AS fit_disp_q,
           NULL::DOUBLE AS fit_req),
       a.prod_mrp AS mrp,
       a.prod_ssn AS ssn,
       coalesce(s.store_name, l.werks) AS store_name,
       (21 - least(greatest(coalesce(st_rank, 20), 1), 20)) / 20 AS store_priority,
       l.maj_cat AS maj_cat_canon,
       elig_flag,
       elig_reason
FROM ${listing_eligibility} l
LEFT JOIN ${article_details} a ON a.gen_art_number = l.gen_art_number
LEFT JOIN ${store_details} s ON s.store = l.werks
