SELECT source, doc_ref AS source_document_id, document_type, location_id, site_name, country,
    inspection_end_date AS inspection_date, issue_date, last_updated_date,
    CAST(NULL AS VARCHAR) AS severity, CAST(NULL AS VARCHAR) AS outcome
FROM bronze_load
QUALIFY row_number() OVER (
    PARTITION BY source, doc_ref
    ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC,
        source_file, row_ord) = 1
UNION ALL
SELECT 'audit', report_ref, report_type, location_id, facility_name, facility_country,
    audit_day, report_day, received_day, severity, outcome
FROM audit_rows
WHERE failures = ''
QUALIFY row_number() OVER (PARTITION BY report_ref ORDER BY received_at DESC, record_id DESC) = 1
