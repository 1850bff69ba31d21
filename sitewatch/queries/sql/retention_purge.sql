WITH winners AS (
    SELECT ingestion_batch_id, source_file, row_ord, true AS wins FROM site_winners
    UNION SELECT ingestion_batch_id, source_file, row_ord, true FROM document_winners
)
SELECT ingestion_batch_id, source_file, row_ord,
    CASE WHEN run_ts IS NULL THEN 'no_run'
         WHEN run_ts AT TIME ZONE 'UTC' >= today.day - INTERVAL 12 MONTH THEN 'recent'
         WHEN wins THEN 'current' END AS keep_reason,
    coalesce(failures = '', false) AS in_bronze
FROM raw_exports
LEFT JOIN run_rows USING (ingestion_batch_id, source_file, row_ord)
LEFT JOIN winners USING (ingestion_batch_id, source_file, row_ord)
JOIN today ON true
WHERE keep_reason IS NOT NULL
