SELECT r.*, row_number() OVER (ORDER BY run_ts, ingestion_batch_id) AS run_no,
    EXISTS (SELECT 1 FROM run_rows e WHERE e.ingestion_batch_id = r.ingestion_batch_id) AS has_rows
FROM ingest_runs r
