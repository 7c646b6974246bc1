-- What a full load leaves in each copy and in the watermark table.
SELECT table_name, 'ok' AS status, count(*) AS rows_loaded, count(*) AS target_rows,
       make_timestamp(max(nanos) // 1000) AS watermark
FROM ${source_times}
GROUP BY table_name
