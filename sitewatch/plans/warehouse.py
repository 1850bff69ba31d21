"""Table definitions and storage paths for a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.operators.matching import DEFAULT_MATCH_RULES, MatchRules
from sitewatch.sources.tables import Table

_BATCH_COLUMN = "ingestion_batch_id"
_BATCH_SCHEMA = {_BATCH_COLUMN: "string"}
_FILE_KEY = (_BATCH_COLUMN, "source_file")
_ROW_KEY = schemas.ROW_KEY


class Warehouse:
    """Catalog of the tables under one root directory. Each table is created on its first write.

    All name-matching jobs use ``match_rules``. Any other keyword argument attaches an external
    DataFrame to the table of that name without copying the data, e.g. a registry owned by another
    team or raw history from a legacy system.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        match_rules: MatchRules = DEFAULT_MATCH_RULES,
        **external_dfs: DataFrame,
    ):
        self.spark = spark
        self.match_rules = match_rules
        self.root = str(root).rstrip("/")

        def table(
            path: str, schema: schemas.Schema, *key: str, by: str | None = None
        ) -> Table:
            external_df = external_dfs.pop(path.rpartition("/")[2], None)
            return Table(spark, f"{self.root}/{path}", schema, key, by, external_df)

        self.registry = table("master/registry", schemas.REGISTRY)
        self.accepted_types = table("master/accepted_types", schemas.ACCEPTED_TYPES)
        self.reviews = table("master/reviews", schemas.MATCH_REVIEWS, "review_id")

        report_schema = _BATCH_SCHEMA | schemas.LOAD_REPORT | {"error": "string"}
        drift_schema = _BATCH_SCHEMA | schemas.SCHEMA_DRIFT
        run_sizes_args = schemas.RUN_SIZES, *schemas.RUN_SIZES
        self.runs = table("raw/runs", schemas.RUNS, _BATCH_COLUMN)
        self.raw = table("raw/raw", schemas.RAW, *_ROW_KEY, by=_BATCH_COLUMN)
        self.raw_counts = table("raw/raw_counts", schemas.RAW_COUNTS, "part")
        self.load_reports = table(
            "raw/load_reports", report_schema, *_FILE_KEY, "status"
        )
        self.header_drift = table(
            "raw/header_drift", drift_schema, *_FILE_KEY, "header", "column_number"
        )
        self.receipts = table("raw/receipts", schemas.RECEIPTS, "receipt_id")
        self.notification_receipts = table(
            "raw/notification_receipts", schemas.NOTIFICATION_RECEIPTS, "receipt_id"
        )

        self.bronze = table(
            "bronze/bronze", schemas.BRONZE, *_ROW_KEY, by=_BATCH_COLUMN
        )
        self.audit_bronze = table(
            "bronze/audit_bronze", schemas.AUDIT_BRONZE, "record_id"
        )
        self.rejected = table(
            "bronze/rejected", schemas.REJECTED, *_ROW_KEY, by="source"
        )
        self.validated_runs = table("bronze/validated_runs", *run_sizes_args)
        self.run_marks = table("bronze/run_marks", schemas.RUN_MARKS, _BATCH_COLUMN)

        self.sites = table("silver/sites", schemas.STORED_SITES, "location_id")
        self.documents = table(
            "silver/documents", schemas.STORED_DOCUMENTS, "source_document_id"
        )
        self.provider_documents = table("silver/provider_documents", schemas.DOCUMENT)
        self.site_merge_log = table(
            "silver/site_merge_log", schemas.SITE_MERGE_LOG, _BATCH_COLUMN
        )
        self.site_history = table("silver/site_history", schemas.SITE_HISTORY)
        self.review_queue = table("silver/review_queue", schemas.REVIEW_QUEUE)

        self.master_sites = table("gold/master_sites", schemas.MASTER_SITES)
        self.compliance = table("gold/compliance", schemas.COMPLIANCE)
        self.alerts = table("gold/alerts", schemas.STORED_ALERTS, "source_document_id")
        self.early_outcomes = table("gold/early_outcomes", schemas.OUTCOMES)
        self.merged_runs = table("gold/merged_runs", *run_sizes_args)
        self.quality = table("gold/quality", schemas.QUALITY_REPORT)

        country_date_key = "country", "detection_date"
        self.events = table("monitoring/events", schemas.EVENTS, "event_id")
        self.tracked = table("monitoring/tracked", schemas.TRACKED_DOCUMENTS, "doc_ref")
        self.followed_runs = table("monitoring/followed_runs", *run_sizes_args)
        self.status = table("monitoring/status", schemas.SITE_STATUS)
        self.effective_status = table(
            "monitoring/effective_status", schemas.EFFECTIVE_STATUS
        )
        self.geo_risk = table("monitoring/geo_risk", schemas.GEO_RISK)
        self.geo_alerts = table(
            "monitoring/geo_alerts", schemas.GEO_ALERTS, *country_date_key
        )
        self.outbox = table(
            "monitoring/outbox", schemas.STORED_OUTBOX, "notification_id"
        )
        self.risk_outbox = table(
            "monitoring/risk_outbox", schemas.RISK_OUTBOX, "notification_id"
        )
        self.resolution_outbox = table(
            "monitoring/resolution_outbox", schemas.RESOLUTION_OUTBOX, "notification_id"
        )
        self.model_reports = table(
            "models/model_reports", schemas.MODEL_REPORTS, "path"
        )

        if external_dfs:
            raise ValueError(f"No such tables: {sorted(external_dfs)}")

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }
