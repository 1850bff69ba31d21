SELECT ingestion_batch_id, source_file, row_ord, column_name
FROM raw_exports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    source, location_id, doc_ref, site_name, country, document_type, inspection_end_date,
    issue_date))
WHERE cell IS NULL
