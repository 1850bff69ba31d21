WITH tried AS (
    SELECT DISTINCT o.notification_id, r.receipt_id, r.status, r.received_at
    FROM notification_outbox o
    JOIN notification_receipts r
        USING (source_document_id, detected_in_batch_id, recipient_type, channel)
    WHERE r.status IN ('sent', 'failed')
        AND (recipient_type = 'internal' OR CAST(r.client_id AS VARCHAR) = o.recipient_id)
)
SELECT o.* EXCLUDE (status, sent_at), coalesce(t.status, 'pending') AS status,
    CASE WHEN t.status = 'sent' THEN t.received_at END AS sent_at,
    count(t.receipt_id) OVER (PARTITION BY notification_id) AS attempts
FROM notification_outbox o
LEFT JOIN tried t USING (notification_id)
QUALIFY row_number() OVER (
    PARTITION BY notification_id ORDER BY t.received_at DESC, t.receipt_id DESC) = 1
