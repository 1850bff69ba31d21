SELECT left(sha256(CAST(to_json(struct_pack(source_document_id, detected_in_batch_id)) AS VARCHAR)),
        32) AS event_id,
    e.* EXCLUDE (run_no, event_day),
    (SELECT min(r.registry_site_id) FROM site_registry r WHERE r.location_id = e.location_id)
        AS registry_site_id,
    event_type = 'ncr_detected' AND EXISTS (
        SELECT 1 FROM ncr_events x
        WHERE x.location_id = e.location_id AND x.event_type = 'ncr_resolved'
            AND x.event_timestamp < e.event_timestamp) AS is_reissued
FROM ncr_events e
