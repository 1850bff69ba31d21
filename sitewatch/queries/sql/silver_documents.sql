SELECT * EXCLUDE (ingestion_batch_id, ingested_at)
FROM incremental_documents_merge
