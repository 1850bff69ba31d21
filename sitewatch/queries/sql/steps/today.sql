SELECT CAST(max(run_ts) AT TIME ZONE 'UTC' AS DATE) AS day
FROM ingest_runs
