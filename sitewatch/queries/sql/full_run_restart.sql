SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze_load
UNION ALL SELECT 'rejected', count(*) FROM bronze_quarantine
UNION ALL SELECT 'sites', count(*) FROM silver_sites
UNION ALL SELECT 'documents', count(*) FROM silver_documents
UNION ALL SELECT 'compliance', count(*) FROM gold_site_compliance
UNION ALL SELECT 'alerts', count(*) FROM gold_ncr_alerts
