-- Plays the runs one by one. Each step holds the reports that are open or have just been closed,
-- and one row without a document, which keeps the recursion going.
WITH RECURSIVE openers AS MATERIALIZED (
    SELECT c.run_no, c.doc_ref, c.location_id, c.country, c.issue_date
    FROM reports_after_runs c
    JOIN numbered_runs r USING (run_no)
    SEMI JOIN bronze_load b ON b.doc_ref = c.doc_ref AND b.ingestion_batch_id = r.ingestion_batch_id
), listed AS MATERIALIZED (
    SELECT DISTINCT ingestion_batch_id, doc_ref FROM run_rows
), steps (run_no, doc_ref, location_id, country, issue_date, event_type) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::DATE, 'none'
    UNION ALL (
        WITH open AS (FROM steps WHERE event_type <> 'ncr_resolved')
        SELECT r.run_no, o.doc_ref, o.location_id, o.country, o.issue_date,
            if(o.doc_ref IS NOT NULL AND r.is_full_snapshot AND r.has_rows AND l.doc_ref IS NULL,
               'ncr_resolved', 'none')
        FROM open o
        JOIN numbered_runs r ON r.run_no = o.run_no + 1
        LEFT JOIN listed l ON l.ingestion_batch_id = r.ingestion_batch_id AND l.doc_ref = o.doc_ref
        UNION ALL
        SELECT n.*, 'ncr_detected'
        FROM open clock
        JOIN openers n ON clock.doc_ref IS NULL AND n.run_no = clock.run_no + 1
        ANTI JOIN open o ON o.doc_ref = n.doc_ref
    )
)
SELECT location_id, country, doc_ref AS source_document_id, event_type, run_ts AS event_timestamp,
    ingestion_batch_id AS detected_in_batch_id, issue_date, run_no,
    CAST(run_ts AT TIME ZONE 'UTC' AS DATE) AS event_day
FROM steps
JOIN numbered_runs USING (run_no)
WHERE event_type <> 'none'
