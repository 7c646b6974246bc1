-- The rows of `snapshots`, which the enclosing statement defines, per centre and article.
SELECT rdc, gen_art_number,
       min(maj_cat) AS maj_cat, min(gen_art_desc) AS gen_art_desc, min(clr) AS clr, min(mrp) AS mrp,
       min(ssn) AS ssn,
       count(DISTINCT article_number) AS var_art_count,
       count(DISTINCT sz) AS size_count,
       coalesce(sum(COLUMNS('^(stk_qty|hold_qty|pend_qty|alloc_pend|fnl_q)$')), 0) AS '\1_total',
       max(stock_date) AS snapshot_date
FROM snapshots
GROUP BY rdc, gen_art_number
