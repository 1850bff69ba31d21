WITH checks (table_name, column_name, check_name, failures) AS (VALUES
    ('sites', 'location_id', 'not_null',
        (SELECT count(*) FROM silver_sites WHERE location_id IS NULL)),
    ('documents', 'source_document_id', 'not_null',
        (SELECT count(*) FROM silver_documents WHERE source_document_id IS NULL)),
    ('registry', 'registry_site_id', 'not_null',
        (SELECT count(*) FROM site_registry WHERE registry_site_id IS NULL)),
    ('alerts', 'source_document_id', 'not_null',
        (SELECT count(*) FROM gold_ncr_alerts WHERE source_document_id IS NULL)),
    ('raw', 'source', 'not_null',
        (SELECT count(*) FROM raw_exports WHERE source IS NULL)),
    ('raw', 'ingestion_batch_id', 'not_null',
        (SELECT count(*) FROM raw_exports WHERE ingestion_batch_id IS NULL)),
    ('bronze', 'doc_ref', 'not_null',
        (SELECT count(*) FROM bronze_load WHERE doc_ref IS NULL)),
    ('bronze', 'location_id', 'not_null',
        (SELECT count(*) FROM bronze_load WHERE location_id IS NULL)),
    ('bronze', 'site_name', 'not_null',
        (SELECT count(*) FROM bronze_load WHERE site_name IS NULL)),
    ('bronze', 'country', 'not_null',
        (SELECT count(*) FROM bronze_load WHERE country IS NULL)),
    ('bronze', 'document_type', 'not_null',
        (SELECT count(*) FROM bronze_load WHERE document_type IS NULL)),
    ('rejected', 'source', 'not_null',
        (SELECT count(*) FROM bronze_quarantine WHERE source IS NULL)),
    ('rejected', 'ingestion_batch_id', 'not_null',
        (SELECT count(*) FROM bronze_quarantine WHERE ingestion_batch_id IS NULL)),
    ('rejected', 'raw_row', 'not_null',
        (SELECT count(*) FROM bronze_quarantine WHERE raw_row IS NULL)),
    ('rejected', 'rejection_reason', 'not_null',
        (SELECT count(*) FROM bronze_quarantine WHERE rejection_reason IS NULL)),
    ('sites', 'site_name', 'not_null',
        (SELECT count(*) FROM silver_sites WHERE site_name IS NULL)),
    ('documents', 'document_type', 'not_null',
        (SELECT count(*) FROM silver_documents WHERE document_type IS NULL)),
    ('compliance', 'registry_site_id', 'not_null',
        (SELECT count(*) FROM gold_site_compliance WHERE registry_site_id IS NULL)),
    ('sites', 'location_id', 'unique', (SELECT count(location_id) FROM (
        SELECT location_id FROM silver_sites GROUP BY ALL HAVING count(*) > 1))),
    ('documents', 'source_document_id', 'unique', (SELECT count(source_document_id) FROM (
        SELECT source_document_id FROM silver_documents GROUP BY ALL HAVING count(*) > 1))),
    ('registry', 'registry_site_id', 'unique', (SELECT count(registry_site_id) FROM (
        SELECT registry_site_id FROM site_registry GROUP BY ALL HAVING count(*) > 1))),
    ('alerts', 'source_document_id', 'unique', (SELECT count(source_document_id) FROM (
        SELECT source_document_id FROM gold_ncr_alerts GROUP BY ALL HAVING count(*) > 1))),
    ('documents', 'document_type', 'accepted_values', (SELECT count(DISTINCT document_type)
        FROM silver_documents WHERE document_type NOT IN ('GMPC', 'GMPNC'))),
    ('compliance', 'document_type', 'accepted_values', (SELECT count(DISTINCT document_type)
        FROM gold_site_compliance WHERE document_type NOT IN ('GMPC', 'GMPNC'))),
    ('alerts', 'notification_status', 'accepted_values', (SELECT count(DISTINCT notification_status)
        FROM gold_ncr_alerts WHERE notification_status NOT IN ('pending', 'sent', 'failed'))),
    ('bronze', '*', 'batch_duplicates', (SELECT count(*) FROM check_batch_duplicates
        WHERE ingestion_batch_id = (SELECT ingestion_batch_id FROM bronze_load
            ORDER BY ingested_at DESC, ingestion_batch_id DESC LIMIT 1)))
)
SELECT table_name, column_name, check_name,
    if(check_name = 'accepted_values', 'warn', 'error') AS severity,
    failures, failures = 0 AS passed
FROM checks
