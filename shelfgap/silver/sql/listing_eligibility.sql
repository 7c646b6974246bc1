-- Listing rows with their eligibility.
SELECT *,
       coalesce(mj_req > 0 AND stk_ttl > 0, false)::BIGINT AS elig_flag,
       coalesce(if(mj_req <= 0, 'NO_DEMAND', NULL), if(stk_ttl <= 0, 'NO_STOCK', NULL),
                if(listing <> 0, 'OK', 'NOT_LISTED')) AS elig_reason
FROM listing_history
