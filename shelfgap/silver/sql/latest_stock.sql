-- Units per centre and article on their latest snapshot date.
SELECT rdc, gen_art_number, stock_date, sum(coalesce(stk_qty, 0)) AS units
FROM dc_stock
WHERE rdc IS NOT NULL AND gen_art_number IS NOT NULL AND stock_date IS NOT NULL
GROUP BY rdc, gen_art_number, stock_date
QUALIFY stock_date = max(stock_date) OVER (PARTITION BY rdc, gen_art_number)
