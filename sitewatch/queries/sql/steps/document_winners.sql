SELECT *
FROM bronze_load
QUALIFY row_number() OVER (
    PARTITION BY doc_ref
    ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC,
        source_file, row_ord) = 1
