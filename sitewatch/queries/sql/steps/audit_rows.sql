-- The audit records with their dates read and their failures named.
WITH dated AS (
    SELECT *,
        if(regexp_full_match(audited_on, '\d\d/\d\d/\d{4}') AND audited_on NOT LIKE '%0000',
           CAST(try_strptime(audited_on, '%d/%m/%Y') AS DATE), NULL) AS audit_day,
        if(regexp_full_match(reported_on, '\d\d/\d\d/\d{4}') AND reported_on NOT LIKE '%0000',
           CAST(try_strptime(reported_on, '%d/%m/%Y') AS DATE), NULL) AS report_day,
        CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day
    FROM audit_records
)
SELECT *, concat_ws(' ',
    if(report_ref IS NULL, 'report_ref', NULL),
    if(facility_name IS NULL, 'facility_name', NULL),
    if(facility_country IS NULL, 'facility_country', NULL),
    if(report_type IS NULL, 'report_type', NULL),
    CASE WHEN audited_on IS NULL THEN 'audited_on_null'
         WHEN audit_day IS NULL THEN 'audited_on_invalid' END,
    CASE WHEN reported_on IS NULL THEN 'reported_on_null'
         WHEN report_day IS NULL THEN 'reported_on_invalid' END) AS failures
FROM dated
