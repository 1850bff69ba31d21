SELECT source, doc_ref AS source_document_id, document_type, location_id, site_name, country,
    inspection_end_date AS inspection_date, issue_date, last_updated_date,
    CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS outcome,
    ingestion_batch_id, ingested_at
FROM document_winners
