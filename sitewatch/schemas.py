"""Schemas of the input and stored tables, as mappings from column name to SQL type."""

Schema = dict[str, str]

CERTIFICATE = "GMPC"
REPORT = "GMPNC"

# Export fields, in column order.
EXPORT_FIELDS = (
    "certificate_number",
    "doc_ref",
    "document_type",
    "mia_number",
    "organisation_id",
    "location_id",
    "site_name",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "city",
    "postcode",
    "country",
    "duns_number",
    "site_nca_reference",
    "inspection_end_date",
    "issue_date",
    "last_updated_date",
)
DATE_FIELDS = ("inspection_end_date", "issue_date", "last_updated_date")

# Export fields that describe a site rather than a document.
SITE_ATTRIBUTES = (
    "organisation_id",
    "site_name",
    "address_1",
    "address_2",
    "address_3",
    "address_4",
    "city",
    "postcode",
    "country",
    "duns_number",
    "site_nca_reference",
)

# String fields of the audit firm's feed, in column order.
AUDIT_FIELDS = (
    "report_ref",
    "report_type",
    "location_id",
    "facility_name",
    "facility_country",
    "audited_on",
    "reported_on",
    "severity",
    "outcome",
    "remarks",
)

# Composite key that identifies an ingested row.
ROW_KEY = ("ingestion_batch_id", "source_file", "row_ord")

# Input columns needed to build documents, alerts and events.
DOCUMENT_FIELDS = (
    *ROW_KEY,
    *DATE_FIELDS,
    "source",
    "doc_ref",
    "document_type",
    "location_id",
    "site_name",
    "country",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def _typed_fields(sql_type: str, *names: str) -> Schema:
    return dict.fromkeys(names, sql_type)


def _string_fields(*names: str) -> Schema:
    return _typed_fields("string", *names)


# Inputs.

RAW = {
    **_string_fields("ingestion_batch_id", "source", "source_file"),
    "row_ord": "bigint",
    **_string_fields(*EXPORT_FIELDS),
}
RUNS = {
    **_string_fields("ingestion_batch_id", "source"),
    "run_ts": "timestamp",
    "is_full_snapshot": "boolean",
}
EXPORT_FILES = {
    **_string_fields("source_file", "source", "ingestion_batch_id"),
    "content": "binary",
}
SOURCE_SPECS = {
    **_string_fields("source", "file_pattern"),
    "header_row": "int",
    "headers": f"struct<{to_ddl(_string_fields(*EXPORT_FIELDS))}>",
    "missing_tokens": "array<string>",
}
ACCEPTED_TYPES = {"document_type": "string", "added_at": "date", "added_by": "string"}
REGISTRY_ENTRY = _string_fields(
    "registry_site_id",
    "location_id",
    "canonical_name",
    "canonical_address",
    "city",
    "country",
)
REGISTRY = {**REGISTRY_ENTRY, "region": "string", "scopes": "array<string>"}
AUDIT_RECORDS = {
    "record_id": "bigint",
    **_string_fields(*AUDIT_FIELDS),
    "received_at": "timestamp",
}
MATCH_REVIEWS = {
    "review_id": "bigint",
    **_string_fields(
        "location_id", "registry_site_id", "site_name", "address_1", "city", "decision"
    ),
    "decided_at": "timestamp",
}
RECEIPTS = {
    "receipt_id": "bigint",
    **_string_fields("source_document_id", "status", "channel", "detail"),
    "received_at": "timestamp",
}
NOTIFICATION_RECEIPTS = {
    "receipt_id": "bigint",
    **_string_fields("source_document_id", "detected_in_batch_id", "recipient_type"),
    "client_id": "bigint",
    **_string_fields("channel", "status"),
    "received_at": "timestamp",
}
OFFERS = {
    **_typed_fields("bigint", "offer_id", "client_id"),
    **_string_fields("location_id", "alternative_location_id"),
    "taken_up": "boolean",
    "offered_at": "timestamp",
}
CLIENT_ACCOUNTS = {
    "client_id": "bigint",
    "client_name": "string",
    "grace_months": "int",
    **_typed_fields("array<string>", "regions", "channels"),
}
CLIENT_SITES = {"client_id": "bigint", "location_id": "string", "recorded_on": "date"}
SUPPLY_LINKS = _string_fields(
    "upstream_location_id", "downstream_location_id", "material"
)

# Loading and bronze.

LOAD_REPORT = {
    **_string_fields("source_file", "file_format", "status"),
    "header_row": "int",
    "row_count": "bigint",
}
SCHEMA_DRIFT = {
    **_string_fields("source_file", "kind", "header"),
    "column_number": "int",
    "severity": "string",
}
BRONZE = {**RAW, **_typed_fields("date", *DATE_FIELDS), "ingested_at": "timestamp"}
AUDIT_BRONZE = {**AUDIT_RECORDS, **_typed_fields("date", "audited_on", "reported_on")}
REJECTED = {
    **_string_fields("source", "ingestion_batch_id", "source_file"),
    "row_ord": "bigint",
    **_string_fields("raw_row", "rejection_reason"),
    "rejected_at": "timestamp",
}
RUN_SIZES = {"ingestion_batch_id": "string", "raw_rows": "bigint"}
RAW_COUNTS = {
    **_string_fields("part", "ingestion_batch_id", "source"),
    "raw_rows": "bigint",
}
RUN_MARKS = {
    **_string_fields("ingestion_batch_id", "source"),
    "ingested_at": "timestamp",
    "newest_update": "date",
}

# Silver. Sites and documents store the lineage columns (ORIGIN) of the row kept by deduplication,
# so a later merge can determine whether an incoming row supersedes it.

ORIGIN = {name: BRONZE[name] for name in (*ROW_KEY, "ingested_at")}
SITE = {**_string_fields("location_id", *SITE_ATTRIBUTES), "last_updated_date": "date"}
MATCH = {
    **_string_fields("registry_site_id", "match_confidence"),
    "match_score": "double",
}
STORED_SITES = {**SITE, **MATCH, "related_site_id": "string", **ORIGIN}
DOCUMENT = {
    **_string_fields(
        "source",
        "source_document_id",
        "document_type",
        "location_id",
        "site_name",
        "country",
    ),
    **_typed_fields("date", "inspection_date", "issue_date", "last_updated_date"),
    **_string_fields("severity", "outcome"),
}
STORED_DOCUMENTS = {**DOCUMENT, **ORIGIN}
SITE_MERGE_LOG = {
    "ingestion_batch_id": "string",
    **_typed_fields(
        "bigint", "inserted_sites", "replaced_sites", "ignored_sites", "total_sites"
    ),
}
SITE_HISTORY = {
    **_string_fields("location_id", *SITE_ATTRIBUTES),
    **_typed_fields("date", "valid_from", "valid_to"),
    "is_current": "boolean",
}
REVIEW_QUEUE = {
    "location_id": "string",
    "candidate_rank": "int",
    "registry_site_id": "string",
    "name_score": "double",
    "address_distance": "int",
}

# Gold.

MASTER_SITES = {**REGISTRY_ENTRY, "origin": "string"}
COMPLIANCE = {
    **_string_fields("registry_site_id", "canonical_name", "country"),
    **_string_fields("source", "source_document_id", "document_type"),
    **_typed_fields("date", "inspection_date", "issue_date"),
    **_string_fields("severity", "outcome"),
}
ALERTS = {
    **_string_fields(
        "source_document_id", "document_type", "location_id", "site_name", "country"
    ),
    **_typed_fields("date", "inspection_date", "issue_date", "last_updated_date"),
    "detected_at": "timestamp",
    "notification_status": "string",
    "notified_at": "timestamp",
}
STORED_ALERTS = {**ALERTS, "attempts": "bigint"}
OUTCOMES = {
    "source_document_id": "string",
    "receipts": "bigint",
    "latest": "struct<received_at timestamp, receipt_id bigint, status string>",
}
QUALITY_REPORT = {
    **_string_fields("table_name", "column_name", "check_name", "severity"),
    "failures": "bigint",
    "passed": "boolean",
}

# Monitoring.

EVENTS = {
    **_string_fields(
        "event_id", "location_id", "country", "source_document_id", "event_type"
    ),
    "event_timestamp": "timestamp",
    "detected_in_batch_id": "string",
    "issue_date": "date",
    "registry_site_id": "string",
    "is_reissued": "boolean",
}
_RUN_STRUCT_TYPE = "struct<run_ts timestamp, ingestion_batch_id string>"
_FINDING_STRUCT_TYPE = "struct<location_id string, country string, issue_date date>"
TRACKED_DOCUMENTS = {
    "doc_ref": "string",
    "last_updated_date": "date",
    "last_seen": _RUN_STRUCT_TYPE,
    "finding": _FINDING_STRUCT_TYPE,
    "open_detection": f"struct<run {_RUN_STRUCT_TYPE}, finding {_FINDING_STRUCT_TYPE}>",
}
SITE_STATUS = {
    **_string_fields("location_id", "registry_site_id", "current_status"),
    **_typed_fields("bigint", "active_ncr_count", "total_ncr_count"),
    **_typed_fields("date", "first_ncr_date", "last_ncr_date", "last_resolved_date"),
    "avg_resolution_days": "double",
}
EFFECTIVE_STATUS = {
    name: sql_type
    for name, sql_type in SITE_STATUS.items()
    if name != "registry_site_id"
}
GEO_RISK = {
    "country": "string",
    "detection_date": "date",
    **_typed_fields("bigint", "detections", "detections_30d"),
    "is_flagged": "boolean",
}
GEO_ALERTS = {"country": "string", "detection_date": "date", "detections_30d": "bigint"}
OUTBOX = {
    **_string_fields(
        "notification_id", "source_document_id", "detected_in_batch_id", "event_type"
    ),
    **_string_fields("recipient_type", "recipient_id", "channel"),
    "stage": "int",
    "status": "string",
    "sent_at": "timestamp",
}
STORED_OUTBOX = {**OUTBOX, "attempts": "bigint"}
RESOLUTION_OUTBOX = {
    **_string_fields(
        "notification_id", "source_document_id", "detected_in_batch_id", "location_id"
    ),
    "resolved_at": "timestamp",
    "resolved_by": "string",
    "active_ncr_count": "bigint",
    **_string_fields("site_status", "recipient_type", "recipient_id", "channel"),
    "stage": "int",
    "status": "string",
}
RISK_OUTBOX = {
    **_string_fields("notification_id", "alert_kind", "country"),
    "alert_date": "date",
    **_string_fields("source_document_id", "detected_in_batch_id"),
    **_string_fields("upstream_location_id", "downstream_location_id"),
    **_string_fields("recipient_type", "recipient_id", "channel", "status"),
    "sent_at": "timestamp",
}
MODEL_REPORTS = {
    **_string_fields("model", "path"),
    **_typed_fields("bigint", "training_rows", "held_out_rows", "held_out_positives"),
    **_typed_fields("double", "mean_probability", "auc", "baseline_auc"),
}
