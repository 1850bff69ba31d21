WITH loads AS (
    SELECT ingestion_batch_id, source, run_ts, 'run' AS layer FROM ingest_runs
    UNION ALL SELECT ingestion_batch_id, source, NULL, 'raw' FROM raw_exports
    UNION ALL SELECT ingestion_batch_id, source, NULL, 'valid' FROM bronze_load
    UNION ALL SELECT ingestion_batch_id, source, NULL, 'rejected' FROM bronze_quarantine
)
SELECT ingestion_batch_id, source, max(run_ts) AS run_ts,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'valid') AS valid_rows,
    count(*) FILTER (layer = 'rejected') AS rejected_rows
FROM loads
GROUP BY ALL
