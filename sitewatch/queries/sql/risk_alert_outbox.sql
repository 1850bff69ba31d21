WITH subscribed AS (
    SELECT DISTINCT client_id, unnest(coalesce(channels, ['email', 'push', 'dashboard'])) AS channel
    FROM client_accounts
), warnings AS (
    SELECT alert_kind, country, event_day AS alert_date, source_document_id, detected_in_batch_id,
        upstream_location_id, downstream_location_id, 'client' AS recipient_type,
        CAST(client_id AS VARCHAR) AS recipient_id, channel
    FROM supply_chain_alerts
    JOIN ncr_detections USING (source_document_id, detected_in_batch_id)
    JOIN subscribed USING (client_id)
    WHERE channel IN ('email', 'push', 'dashboard')
    UNION ALL
    SELECT 'geo_risk', country, detection_date, NULL, NULL, NULL, NULL, 'internal', 'team', 'email'
    FROM geo_risk
    WHERE is_flagged
)
SELECT concat_ws(':',
        left(sha256(to_json(struct_pack(alert_kind, country, alert_date, source_document_id,
                                        detected_in_batch_id, downstream_location_id))), 32),
        recipient_id, channel) AS notification_id,
    *, 'pending' AS status, CAST(NULL AS TIMESTAMPTZ) AS sent_at
FROM warnings
