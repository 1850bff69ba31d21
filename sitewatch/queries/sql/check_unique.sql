WITH cells (table_name, column_name, repeated_value) AS (
    SELECT 'site_registry', 'registry_site_id', registry_site_id FROM site_registry
    UNION ALL SELECT 'site_registry', 'location_id', location_id FROM site_registry
    UNION ALL SELECT 'audit_records', 'report_ref', report_ref FROM audit_records
    UNION ALL SELECT 'raw_exports', 'doc_ref', doc_ref FROM raw_exports
)
SELECT table_name, column_name, repeated_value, count(*) AS occurrences
FROM cells
GROUP BY ALL
HAVING count(repeated_value) > 1
