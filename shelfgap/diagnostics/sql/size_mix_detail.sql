-- Every shipped article's sent and wanted sizes.
SELECT session_id, store, maj_cat, gen_art_number, sent_total,
       map(list(sz ORDER BY sz), list({sent_qty: sent_qty, sent_pct: s, demand_pct: e} ORDER BY sz)) AS size_mix,
       sum(if(e > 0, (s - e) * (s - e) / e, 0)) AS chi_sq,
       count(*) FILTER (sent_qty = 0) AS unsent_sizes
FROM ${size_shares}
GROUP BY session_id, store, maj_cat, gen_art_number, sent_total
