-- The raw rows that belong to a run, with their dates read and their failures named.
SELECT e.*, r.run_ts, r.is_full_snapshot,
    inspected.day AS inspection_day, issued.day AS issue_day, updated.day AS updated_day,
    concat_ws(' ',
        if(location_id IS NULL, 'location_id', NULL),
        if(doc_ref IS NULL, 'doc_ref', NULL),
        if(site_name IS NULL, 'site_name', NULL),
        if(country IS NULL, 'country', NULL),
        if(document_type IS NULL, 'document_type', NULL),
        CASE WHEN inspection_end_date IS NULL THEN 'inspection_end_date_null'
             WHEN inspected.day IS NULL THEN 'inspection_end_date_invalid' END,
        CASE WHEN issue_date IS NULL THEN 'issue_date_null'
             WHEN issued.day IS NULL THEN 'issue_date_invalid' END) AS failures
FROM raw_exports e
JOIN ingest_runs r ON r.ingestion_batch_id = e.ingestion_batch_id AND r.source = e.source
LEFT JOIN readable_dates inspected ON inspected.text = e.inspection_end_date
LEFT JOIN readable_dates issued ON issued.text = e.issue_date
LEFT JOIN readable_dates updated ON updated.text = e.last_updated_date
