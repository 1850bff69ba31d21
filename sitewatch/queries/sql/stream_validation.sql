SELECT ingestion_batch_id, if(failures = '', 'valid', failures) AS outcome, count(*) AS row_count
FROM run_rows
GROUP BY ALL
