SELECT d.source_document_id, d.location_id, d.inspection_date,
    h.valid_from, h.organisation_id, h.site_name, h.address_1, h.country
FROM silver_documents d
LEFT JOIN site_history_scd2 h ON h.location_id = d.location_id
    AND h.valid_from <= d.inspection_date
    AND d.inspection_date < coalesce(h.valid_to, DATE 'infinity')
