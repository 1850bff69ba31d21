WITH recipients (location_id, recipient_type, recipient_id, channel, stage) AS (
    SELECT location_id, 'internal', 'team', unnest(['email', 'dashboard']), 1
    FROM ncr_event_log
    UNION
    SELECT location_id, 'client', CAST(client_id AS VARCHAR),
        unnest(coalesce(channels, ['email', 'push', 'dashboard'])), 2
    FROM client_sites
    JOIN client_accounts USING (client_id)
)
SELECT concat_ws(':', event_id, recipient_id, channel) AS notification_id,
    source_document_id, detected_in_batch_id, event_type, recipient_type, recipient_id, channel,
    stage, 'pending' AS status, CAST(NULL AS TIMESTAMPTZ) AS sent_at
FROM ncr_event_log
JOIN recipients USING (location_id)
WHERE channel IN ('email', 'push', 'dashboard')
