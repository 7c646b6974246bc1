-- Subjects with at least a thousandth of their kind's skipped rows.
SELECT kind, subject, count(*) AS skipped_rows, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_rows
FROM (
    SELECT unnest(['article', 'store', 'vendor']) AS kind, unnest([gen_art_number::VARCHAR, werks, m_vnd_cd]) AS subject
    FROM alloc_history
    WHERE alloc_status = 'SKIPPED'
)
WHERE subject IS NOT NULL
GROUP BY kind, subject
QUALIFY 1000 * skipped_rows >= total_rows
