WITH marks AS (
    SELECT r.ingestion_batch_id, max(b.last_updated_date) AS high_water_mark
    FROM ingest_runs r
    JOIN bronze_load b ON b.source = r.source
        AND (b.ingested_at, b.ingestion_batch_id) < (r.run_ts, r.ingestion_batch_id)
    GROUP BY ALL
)
SELECT source, ingestion_batch_id, source_file, row_ord, doc_ref, last_updated_date, high_water_mark
FROM bronze_load
LEFT JOIN marks USING (ingestion_batch_id)
WHERE last_updated_date IS NULL OR high_water_mark IS NULL OR last_updated_date >= high_water_mark
