SELECT r.registry_site_id, r.canonical_name, r.country,
    d.source, d.source_document_id, d.document_type, d.inspection_date, d.issue_date,
    d.severity, d.outcome
FROM site_registry r
LEFT JOIN site_matching m ON m.registry_site_id = r.registry_site_id
LEFT JOIN silver_documents d ON d.location_id = m.location_id
