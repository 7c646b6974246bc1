-- One row per row of every source table, with its watermark value in epoch nanoseconds.
SELECT 'listing_sessions' AS table_name, started_at AS nanos FROM listing_sessions
UNION ALL SELECT 'listing_history', parked_at FROM listing_history
UNION ALL SELECT 'alloc_history', NULL FROM alloc_history
UNION ALL SELECT 'majcat_queue', created_at FROM majcat_queue
UNION ALL SELECT 'pending_allocs', approved_at FROM pending_allocs
UNION ALL SELECT 'dc_stock', epoch_ns(stock_date) FROM dc_stock
UNION ALL SELECT 'requirement_inputs', upload_datetime FROM requirement_inputs
UNION ALL SELECT 'size_plan', NULL FROM size_plan
UNION ALL SELECT 'store_master', NULL FROM store_master
UNION ALL SELECT 'product_master', NULL FROM product_master
UNION ALL SELECT 'daily_sales', sales_date FROM daily_sales
