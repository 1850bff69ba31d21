WITH linked AS (
    SELECT d.*, if(d.source = 'audit', f.registry_site_id, m.registry_site_id) AS registry_site_id
    FROM multi_source_documents d
    LEFT JOIN site_matching m ON m.location_id = d.location_id
    LEFT JOIN audit_site_matching f ON f.location_id IS NOT DISTINCT FROM d.location_id
        AND f.facility_name = d.site_name AND f.facility_country = d.country
    WHERE d.document_type IN (SELECT document_type FROM accepted_types)
)
SELECT r.registry_site_id, r.canonical_name, r.country,
    d.source, d.source_document_id, d.document_type, d.inspection_date, d.issue_date,
    d.severity, d.outcome
FROM site_registry r
LEFT JOIN linked d ON d.registry_site_id = r.registry_site_id
