SELECT c.*, a.detected_at
FROM gold_site_compliance c
LEFT JOIN gold_ncr_alerts a USING (source_document_id)
