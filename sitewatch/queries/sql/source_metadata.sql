SELECT source, doc_ref AS source_document_id,
    CAST(to_json(struct_pack(
        certificate_number, mia_number, organisation_id, address_1, address_2, address_3,
        address_4, city, postcode, duns_number, site_nca_reference
    )) AS VARCHAR) AS source_metadata
FROM document_winners
