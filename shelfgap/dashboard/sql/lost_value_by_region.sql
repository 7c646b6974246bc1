-- The week's lost units and their value, from store up to network.
SELECT CASE grouping(store_zone, store_state, store)
           WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'zone' ELSE 'network' END AS level,
       store_zone, store_state, store, count(*) AS alert_count, coalesce(sum(a.lost_qty), 0) AS lost_qty,
       coalesce(sum(a.lost_qty * prod_mrp), 0) AS lost_value, count(*) - count(prod_mrp) AS unpriced_alerts
FROM alert_history a
LEFT JOIN ${store_details} USING (store)
LEFT JOIN ${article_details} USING (gen_art_number)
WHERE store IS NOT NULL AND run_date BETWEEN ${as_of-7} AND ${as_of}
GROUP BY ROLLUP (store_zone, store_state, store)
