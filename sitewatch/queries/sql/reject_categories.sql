WITH reasons AS (
    SELECT ingestion_batch_id, source_file, row_ord,
        unnest(string_split(rejection_reason, ' ')) IN ('location_id', 'doc_ref') AS identifies
    FROM bronze_quarantine
)
SELECT ingestion_batch_id, source_file, row_ord,
    if(bool_or(identifies), 'identification', 'utility') AS category,
    CAST(count(*) FILTER (identifies) AS INT) AS identification_failures,
    CAST(count(*) FILTER (NOT identifies) AS INT) AS utility_failures
FROM reasons
GROUP BY ALL
