WITH daily AS (
    SELECT location_id, last_updated_date AS valid_from, struct_pack(
        organisation_id, site_name, address_1, address_2, address_3, address_4, city, postcode,
        country, duns_number, site_nca_reference) AS attributes
    FROM bronze_load
    WHERE last_updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, last_updated_date
        ORDER BY ingested_at DESC, ingestion_batch_id DESC, source_file, row_ord) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY location_id ORDER BY valid_from)
)
SELECT location_id, attributes.*, valid_from,
    lead(valid_from) OVER (PARTITION BY location_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
