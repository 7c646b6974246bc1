-- Stock per centre and article over all snapshots.
WITH snapshots AS (FROM dc_stock)
FROM ${stock_rollup}
