SELECT source_document_id, detected_at, notification_status, notified_at, attempts
FROM delivered_alerts
