-- Listing rows per session, flag and reason.
SELECT session_id, elig_flag, elig_reason, count(*) AS row_count, count(DISTINCT werks) AS store_count,
       count(DISTINCT gen_art_number) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS session_share
FROM ${listing_eligibility}
GROUP BY session_id, elig_flag, elig_reason
