WITH bad AS (
    SELECT doc_ref, count(*) AS rejected_rows, max(run_ts) AS last_rejected_at
    FROM run_rows WHERE failures <> '' AND doc_ref IS NOT NULL GROUP BY ALL
), good AS (
    SELECT doc_ref, max(ingested_at) AS last_valid_at FROM bronze_load GROUP BY ALL
)
SELECT *,
    CASE WHEN last_valid_at IS NULL THEN 'never_valid'
         WHEN last_valid_at < last_rejected_at THEN 'failing'
         ELSE 'recovered' END AS status
FROM bad
LEFT JOIN good USING (doc_ref)
