SELECT DISTINCT source_document_id, detected_in_batch_id, upstream_location_id,
    downstream_location_id, c.client_id, 'indirect' AS alert_kind,
    EXISTS (SELECT 1 FROM client_sites x
            WHERE x.client_id = c.client_id AND x.location_id = d.location_id) AS also_direct
FROM ncr_detections d
JOIN supply_links ON upstream_location_id = d.location_id
JOIN client_sites c ON c.location_id = downstream_location_id
WHERE upstream_location_id <> downstream_location_id
