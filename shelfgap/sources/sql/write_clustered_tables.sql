-- The groups that clustering produces.
SELECT table_name, first_key, count(*) AS row_count, count(DISTINCT second_key) AS second_keys
FROM (
    SELECT 'listing_history' AS table_name, session_id AS first_key, werks AS second_key FROM listing_history
    UNION ALL SELECT 'alloc_history', session_id, werks FROM alloc_history
    UNION ALL SELECT 'pending_allocs', session_id, st_cd FROM pending_allocs
    UNION ALL SELECT 'dc_stock', rdc, gen_art_number::VARCHAR FROM dc_stock
    UNION ALL SELECT 'daily_sales', make_timestamp(sales_date // 1000)::DATE::VARCHAR, store_code FROM daily_sales
    UNION ALL SELECT 'alert_history', run_date::VARCHAR, rule_id FROM alert_history
)
GROUP BY ALL
