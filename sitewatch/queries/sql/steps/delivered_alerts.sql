SELECT a.* REPLACE (
        coalesce(r.status, 'pending') AS notification_status,
        if(r.status = 'sent', r.received_at, NULL) AS notified_at),
    count(DISTINCT r.receipt_id) OVER (PARTITION BY a.source_document_id) AS attempts
FROM gold_ncr_alerts a
LEFT JOIN delivery_receipts r ON r.source_document_id = a.source_document_id
    AND r.status IN ('sent', 'failed')
QUALIFY row_number() OVER (
    PARTITION BY a.source_document_id ORDER BY r.received_at DESC, r.receipt_id DESC) = 1
