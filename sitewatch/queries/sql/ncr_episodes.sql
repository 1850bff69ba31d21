WITH certified AS (
    SELECT c.source_document_id, min(b.ingested_at) AS known_at
    FROM ncr_resolved_by_certificate c
    JOIN bronze_load b ON b.doc_ref = c.certificate_id
    GROUP BY ALL
), endings AS (
    SELECT source_document_id, run_no, absent_at AS resolved_at, 'absence' AS resolved_by
    FROM ncr_detections WHERE absent_at IS NOT NULL
    UNION ALL
    SELECT source_document_id, run_no, greatest(event_timestamp, known_at), 'certificate'
    FROM ncr_detections JOIN certified USING (source_document_id)
)
SELECT source_document_id, detected_in_batch_id, location_id, event_timestamp AS detected_at,
    resolved_at, resolved_by
FROM ncr_detections
LEFT JOIN endings USING (source_document_id, run_no)
QUALIFY row_number() OVER (
    PARTITION BY source_document_id, run_no ORDER BY resolved_at, resolved_by) = 1
