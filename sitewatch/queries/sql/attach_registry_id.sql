SELECT d.*, m.registry_site_id, m.match_confidence
FROM silver_documents d
JOIN site_matching m USING (location_id)
