WITH steps AS (
    SELECT ingestion_batch_id AS later, lag(ingestion_batch_id) OVER (ORDER BY run_no) AS earlier
    FROM numbered_runs
    WHERE is_full_snapshot AND has_rows
    QUALIFY earlier IS NOT NULL
), in_later AS (
    SELECT later, earlier, doc_ref FROM steps JOIN run_rows ON ingestion_batch_id = later
), in_earlier AS (
    SELECT later, earlier, doc_ref FROM steps JOIN run_rows ON ingestion_batch_id = earlier
), best AS (
    SELECT ingestion_batch_id, doc_ref, to_json(b) AS fields
    FROM bronze_load b
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_batch_id, doc_ref
        ORDER BY last_updated_date DESC NULLS LAST, source_file, row_ord) = 1
), changes (ingestion_batch_id, previous_batch_id, doc_ref, change_kind, changed_fields) AS (
    SELECT later, earlier, y.doc_ref, 'changed', array_to_string(list_filter([
        'certificate_number', 'doc_ref', 'document_type', 'mia_number', 'organisation_id',
        'location_id', 'site_name', 'address_1', 'address_2', 'address_3', 'address_4', 'city',
        'postcode', 'country', 'duns_number', 'site_nca_reference', 'inspection_end_date',
        'issue_date', 'last_updated_date'
    ], lambda name: (x.fields ->> name) IS DISTINCT FROM (y.fields ->> name)), ' ') AS differing
    FROM steps
    JOIN best x ON x.ingestion_batch_id = earlier
    JOIN best y ON y.ingestion_batch_id = later AND y.doc_ref = x.doc_ref
    WHERE differing <> ''
    UNION ALL SELECT *, 'added', NULL FROM (FROM in_later EXCEPT FROM in_earlier)
    UNION ALL SELECT *, 'removed', NULL FROM (FROM in_earlier EXCEPT FROM in_later)
)
SELECT * FROM changes WHERE doc_ref IS NOT NULL
