-- Mean ranks over the whole history, scaled among the stores.
WITH means AS (
    SELECT werks AS store, avg(st_rank) AS m, avg(st_rank) FILTER (st_rank <> 0 AND werks IS NOT NULL) AS n
    FROM listing_history
    GROUP BY werks
)
SELECT store,
       m AS mean_rank,
       coalesce(1 - (m - min(m) OVER ()) / nullif(max(m) OVER () - min(m) OVER (), 0), 0.5) AS r2_priority,
       n AS mean_nonzero_rank,
       coalesce(1 - (n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0.5) AS r10_priority
FROM means
QUALIFY store IS NOT NULL
