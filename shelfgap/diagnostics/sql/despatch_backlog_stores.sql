-- The unconfirmed backlog since yesterday's midnight, and its 25 worst stores.
WITH stores AS (
    SELECT werks, coalesce(sum(qty), 0)::BIGINT AS lost_qty, count(*) AS row_count,
           count(DISTINCT maj_cat) AS majcats, count(DISTINCT gen_art_number) AS gen_arts,
           max(approved_at) AS last_approved, max(last_bdc_at) AS last_bdc
    FROM ${silver_pending}
    WHERE approved_at > ${as_of-1} AND approved_at::DATE <= ${as_of}
      AND (is_closed <> 0 OR bdc_qty <> 0) IS NOT TRUE
    GROUP BY werks
)
SELECT coalesce(sum(lost_qty), 0)::BIGINT AS total_lost_qty, coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       count(*) AS store_count,
       coalesce(list(stores ORDER BY lost_qty DESC, werks NULLS LAST)[1:25], []) AS top_stores
FROM stores
