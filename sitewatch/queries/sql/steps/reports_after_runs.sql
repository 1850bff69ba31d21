-- After each run, the documents whose current version is a non-compliance report.
SELECT r.run_no, r.run_ts, b.*
FROM numbered_runs r
JOIN bronze_load b ON (b.ingested_at, b.ingestion_batch_id) <= (r.run_ts, r.ingestion_batch_id)
QUALIFY document_type = 'GMPNC' AND row_number() OVER (
    PARTITION BY r.run_no, doc_ref
    ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, b.ingestion_batch_id DESC,
        source_file, row_ord) = 1
