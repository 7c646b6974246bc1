-- Stock per centre and article in their latest snapshot.
WITH snapshots AS (
    FROM dc_stock
    QUALIFY stock_date IS NOT DISTINCT FROM max(stock_date) OVER (PARTITION BY rdc, gen_art_number)
)
FROM ${stock_rollup}
