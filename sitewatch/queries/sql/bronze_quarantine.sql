SELECT source, ingestion_batch_id, source_file, row_ord,
    CAST(to_json(struct_pack(
        certificate_number, doc_ref, document_type, mia_number, organisation_id, location_id,
        site_name, address_1, address_2, address_3, address_4, city, postcode, country,
        duns_number, site_nca_reference, inspection_end_date, issue_date, last_updated_date
    )) AS VARCHAR) AS raw_row,
    failures AS rejection_reason, run_ts AS rejected_at
FROM run_rows
WHERE failures <> ''
