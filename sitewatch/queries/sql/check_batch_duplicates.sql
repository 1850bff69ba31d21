SELECT ingestion_batch_id, location_id, doc_ref, site_name, country, document_type,
    inspection_end_date, issue_date, count(*) AS duplicate_count
FROM bronze_load
GROUP BY ALL
HAVING count(*) > 1
