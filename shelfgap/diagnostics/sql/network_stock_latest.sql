-- Each article's stock over the centres' latest snapshots.
SELECT gen_art_number, sum(units) AS network_qty, count(*) AS dc_count, count(*) FILTER (units > 0) AS dcs_with_stock,
       first(rdc ORDER BY units DESC, rdc) AS top_rdc, max(units) AS top_rdc_qty, min(stock_date) AS oldest_snapshot,
       all_dates_qty
FROM ${latest_stock}
JOIN (
    SELECT gen_art_number, coalesce(sum(stk_qty), 0) AS all_dates_qty
    FROM dc_stock
    WHERE rdc IS NOT NULL AND stock_date IS NOT NULL
    GROUP BY ALL
) USING (gen_art_number)
GROUP BY gen_art_number, all_dates_qty
