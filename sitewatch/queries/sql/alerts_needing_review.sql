SELECT a.source_document_id, a.location_id, a.site_name, a.country, a.detected_at,
    m.registry_site_id, m.match_confidence, m.match_score
FROM gold_ncr_alerts a
JOIN site_matching m USING (location_id)
WHERE m.match_confidence <> 'exact'
