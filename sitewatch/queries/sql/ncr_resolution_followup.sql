WITH ended AS (
    SELECT e.*, (
        SELECT count(*)
        FROM ncr_episodes other
        WHERE other.location_id = e.location_id AND other.detected_at <= e.resolved_at
            AND (other.resolved_at IS NULL OR other.resolved_at > e.resolved_at)
    ) AS active_ncr_count
    FROM ncr_episodes e
    WHERE e.resolved_at IS NOT NULL
)
SELECT regexp_replace(notification_id, ':', ':ended:') AS notification_id,
    source_document_id, detected_in_batch_id, location_id, resolved_at, resolved_by,
    active_ncr_count,
    CASE WHEN active_ncr_count = 0 THEN 'compliant' ELSE 'non_compliant' END AS site_status,
    recipient_type, recipient_id, channel, stage, status
FROM ended
JOIN notification_outbox USING (source_document_id, detected_in_batch_id)
