WITH clients AS (
    SELECT location_id, list(DISTINCT client_id ORDER BY client_id) AS ids
    FROM client_sites GROUP BY ALL
)
SELECT source_document_id, detected_in_batch_id, location_id, s.site_name, d.country, issue_date,
    coalesce(ids, []) AS affected_clients, len(affected_clients) AS client_count
FROM ncr_detections d
JOIN silver_sites s USING (location_id)
LEFT JOIN clients USING (location_id)
