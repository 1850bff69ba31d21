SELECT source, ingestion_batch_id, raw_row, rejection_reason, rejected_at
FROM bronze_quarantine
UNION ALL
SELECT 'audit', strftime(received_day, 'audit_%Y%m%d'),
    CAST(to_json(struct_pack(
        report_ref, report_type, location_id, facility_name, facility_country, audited_on,
        reported_on, severity, outcome, remarks
    )) AS VARCHAR),
    failures, received_at
FROM audit_rows
WHERE failures <> ''
