WITH tables AS (
    SELECT r.run_no, location_id, b.ingestion_batch_id = r.ingestion_batch_id AS is_from_run
    FROM numbered_runs r
    JOIN bronze_load b ON (b.ingested_at, b.ingestion_batch_id) <= (r.run_ts, r.ingestion_batch_id)
    QUALIFY row_number() OVER (
        PARTITION BY r.run_no, location_id
        ORDER BY last_updated_date DESC NULLS LAST, ingested_at DESC, b.ingestion_batch_id DESC,
            source_file, row_ord) = 1
), counted AS (
    SELECT ingestion_batch_id,
        (SELECT count(*) FROM tables t WHERE t.run_no = r.run_no) AS size_after,
        (SELECT count(*) FROM tables t WHERE t.run_no = r.run_no - 1) AS size_before,
        (SELECT count(*) FROM tables t WHERE t.run_no = r.run_no AND is_from_run) AS written,
        (SELECT count(DISTINCT location_id) FROM bronze_load b
         WHERE b.ingestion_batch_id = r.ingestion_batch_id) AS offered
    FROM numbered_runs r
)
SELECT ingestion_batch_id, size_after - size_before AS inserted_sites,
    written - inserted_sites AS replaced_sites, offered - written AS ignored_sites,
    size_after AS total_sites
FROM counted
