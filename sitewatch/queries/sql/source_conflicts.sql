WITH per_source AS (
    SELECT *
    FROM bronze_load
    QUALIFY row_number() OVER (
        PARTITION BY source, doc_ref
        ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC,
            source_file, row_ord) = 1
)
SELECT doc_ref AS source_document_id, s.source, w.source AS chosen_source,
    if(s.last_updated_date IS DISTINCT FROM w.last_updated_date, 'behind', 'conflicting') AS kind,
    CAST(w.last_updated_date - s.last_updated_date AS INTEGER) AS days_behind,
    concat_ws(' ',
        if(s.document_type <> w.document_type, 'document_type', NULL),
        if(s.location_id <> w.location_id, 'location_id', NULL),
        if(s.site_name <> w.site_name, 'site_name', NULL),
        if(s.country <> w.country, 'country', NULL),
        if(s.inspection_end_date <> w.inspection_end_date, 'inspection_date', NULL),
        if(s.issue_date <> w.issue_date, 'issue_date', NULL),
        if(kind = 'behind', 'last_updated_date', NULL)) AS differing_fields
FROM per_source s
JOIN document_winners w USING (doc_ref)
WHERE differing_fields <> ''
