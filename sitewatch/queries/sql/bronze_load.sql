SELECT ingestion_batch_id, source, source_file, row_ord,
    certificate_number, doc_ref, document_type, mia_number, organisation_id, location_id,
    site_name, address_1, address_2, address_3, address_4, city, postcode, country, duns_number,
    site_nca_reference,
    inspection_day AS inspection_end_date, issue_day AS issue_date,
    updated_day AS last_updated_date, run_ts AS ingested_at
FROM run_rows
WHERE failures = ''
