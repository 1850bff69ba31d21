SELECT d.*, min(r.event_timestamp) AS absent_at, min(r.event_day) AS absent_day
FROM ncr_events d
LEFT JOIN ncr_events r ON r.source_document_id = d.source_document_id
    AND r.event_type = 'ncr_resolved' AND r.run_no > d.run_no
WHERE d.event_type = 'ncr_detected'
GROUP BY ALL
