SELECT source_document_id, location_id, site_name, country, detected_at, notification_status,
    attempts, CAST(today.day - CAST(detected_at AT TIME ZONE 'UTC' AS DATE) AS INT) AS days_waiting
FROM delivered_alerts
JOIN today ON true
WHERE notification_status IN ('pending', 'failed')
