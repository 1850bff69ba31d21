SELECT o.* EXCLUDE (status, sent_at),
    o.recipient_type = 'internal' OR EXISTS (
        SELECT 1
        FROM delivery_receipts r
        WHERE r.source_document_id = o.source_document_id AND r.status = 'sent'
    ) AS is_released
FROM notification_outbox o
