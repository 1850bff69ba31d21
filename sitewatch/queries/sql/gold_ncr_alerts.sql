SELECT doc_ref AS source_document_id, document_type, location_id, site_name, country,
    inspection_end_date AS inspection_date, issue_date, last_updated_date, run_ts AS detected_at,
    'pending' AS notification_status, CAST(NULL AS TIMESTAMPTZ) AS notified_at
FROM reports_after_runs
QUALIFY row_number() OVER (PARTITION BY doc_ref ORDER BY run_no) = 1
