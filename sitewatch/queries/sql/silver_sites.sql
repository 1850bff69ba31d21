SELECT location_id,
    organisation_id, site_name, address_1, address_2, address_3, address_4, city, postcode,
    country, duns_number, site_nca_reference,
    last_updated_date, CAST(NULL AS VARCHAR) AS registry_site_id, 'unmatched' AS match_confidence
FROM site_winners
