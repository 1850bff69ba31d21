WITH earlier AS (
    SELECT location_id, site_name, country
    FROM bronze_load
    WHERE ingested_at < (SELECT max(run_ts) - 365 * INTERVAL 24 HOUR FROM ingest_runs)
    QUALIFY row_number() OVER (
        PARTITION BY location_id
        ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC,
            source_file, row_ord) = 1
)
SELECT m.*,
    CASE WHEN e.location_id IS NULL THEN 'new'
         WHEN e.site_name <> m.site_name OR e.country <> m.country THEN 'changed'
         ELSE 'kept' END AS change_kind
FROM site_matching m
LEFT JOIN earlier e ON e.location_id = m.location_id
