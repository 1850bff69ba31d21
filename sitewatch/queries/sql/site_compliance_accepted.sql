SELECT r.registry_site_id, r.canonical_name, r.country,
    d.source, d.source_document_id, d.document_type, d.inspection_date, d.issue_date,
    d.severity, d.outcome
FROM site_registry r
LEFT JOIN (
    SELECT * FROM attach_registry_id SEMI JOIN accepted_types USING (document_type)
) d ON d.registry_site_id = r.registry_site_id
