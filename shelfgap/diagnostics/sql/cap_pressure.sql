-- How much each planned share cuts across all stores.
SELECT maj_cat, attr_dim, attr_val, listed_rows, count(*) AS binding_rows, sum(clipped) AS clipped_qty,
       count(DISTINCT store) AS binding_stores, max(req / mj_mbq) AS needed_share
FROM (SELECT *, count(*) OVER (PARTITION BY maj_cat, attr_dim, attr_val) AS listed_rows FROM ${listing_caps})
WHERE clipped > 0
GROUP BY ALL
