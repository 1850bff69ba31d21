SELECT source, column_name, count(*) AS total_rows, count(cell) AS filled_rows,
    count(*) FILTER (replace(cell, ' ', '') = '') AS blank_rows,
    count(cell) / count(*) AS fill_rate
FROM raw_exports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    certificate_number, doc_ref, document_type, mia_number, organisation_id, location_id,
    site_name, address_1, address_2, address_3, address_4, city, postcode, country, duns_number,
    site_nca_reference, inspection_end_date, issue_date, last_updated_date))
GROUP BY ALL
