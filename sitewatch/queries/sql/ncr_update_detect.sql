SELECT source_document_id, a.detected_at, a.last_updated_date AS alerted_updated_date,
    d.last_updated_date, d.document_type, d.location_id, d.issue_date
FROM gold_ncr_alerts a
JOIN silver_documents d USING (source_document_id)
WHERE a.last_updated_date IS DISTINCT FROM d.last_updated_date
