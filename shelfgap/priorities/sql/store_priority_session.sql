-- Ranks scaled within their session: the group's highest, and the store's mean.
WITH ranked AS (
    SELECT session_id, werks, maj_cat, st_rank,
           min(st_rank) OVER (PARTITION BY session_id) AS lo,
           max(st_rank) OVER (PARTITION BY session_id) AS hi,
           avg(st_rank) OVER (PARTITION BY session_id, werks) AS mean_rank
    FROM listing_history
), bounded AS (
    SELECT *, min(mean_rank) OVER (PARTITION BY session_id) AS mean_lo,
           max(mean_rank) OVER (PARTITION BY session_id) AS mean_hi
    FROM ranked
)
SELECT session_id, werks AS store, maj_cat,
       max(b.st_rank) AS st_rank,
       coalesce(1 - (max(b.st_rank) - lo) / nullif(hi - lo, 0), 0.5) AS r1_priority,
       mean_rank,
       coalesce(1 - (mean_rank - mean_lo) / nullif(mean_hi - mean_lo, 0), 0.5) AS r4_priority
FROM bounded b
WHERE session_id IS NOT NULL AND werks IS NOT NULL
GROUP BY session_id, werks, maj_cat, lo, hi, mean_rank, mean_lo, mean_hi
