"""Queries for data quality checks, reconciliation and profiling."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.operators import compliance, profiling, quality, validation
from sitewatch.operators.curation import DECISIONS
from sitewatch.operators.joins import union_all
from sitewatch.plans import gold
from sitewatch.queries.layers import Layers
from sitewatch.sources.inputs import Folder


def quality_report(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Run all 26 quality checks across the layers and report their severity and failure counts."""
    data = Layers(spark, data_dir)
    data.validate_once()
    layers = data.documents, data.alerts, data.rejected
    sites, documents, alerts, rejected = data.matches_and(*layers)
    site_compliance = compliance.site_compliance(data.registry, sites, documents)
    warehouse = data.warehouse(
        raw=data.raw,
        runs=data.runs,
        bronze=data.bronze,
        rejected=rejected,
        sites=sites,
        documents=documents,
        registry=data.registry,
        compliance=compliance.fan_out_by_accepted_type(
            site_compliance, data.accepted_types
        ),
        alerts=alerts,
    )
    return gold.check_quality(warehouse)


def check_not_null(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find raw rows with a null source or required field, reported per column."""
    columns = ("source", *quality.REQUIRED_FIELDS)
    return quality.find_null_cells(
        Layers(spark, data_dir).raw, schemas.ROW_KEY, columns
    )


def check_unique(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find duplicate values in the key columns of the input tables."""
    data = Layers(spark, data_dir)
    check = partial(_run_labelled_check, quality.repeated_values)
    return union_all(
        check("site_registry", data.registry, "registry_site_id"),
        check("site_registry", data.registry, "location_id"),
        check("audit_records", data.audit_records, "report_ref"),
        check("raw_exports", data.raw, "doc_ref"),
    )


def check_accepted_values(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find document types, receipt statuses and review decisions outside the accepted values."""
    data = Layers(spark, data_dir)
    check = partial(_run_labelled_check, quality.unaccepted_values)
    types = quality.KNOWN_DOCUMENT_TYPES
    return union_all(
        check(
            "raw_exports",
            data.raw,
            "document_type",
            allowed=types,
            where="source IS NOT NULL",
        ),
        check(
            "delivery_receipts",
            data.receipts,
            "status",
            allowed=quality.NOTIFICATION_STATUSES,
        ),
        check("match_reviews", data.reviews, "decision", allowed=DECISIONS),
    )


def _run_labelled_check(
    check: Callable, table: str, rows: DataFrame, column: str, **options
) -> DataFrame:
    violations = check(rows, column, **options)
    return violations.selectExpr(
        f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
    )


def check_batch_duplicates(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find duplicate rows within each ingestion batch."""
    return quality.batch_duplicates(Layers(spark, data_dir).bronze)


def unknown_type_monitor(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find document types that appear in the data but are not on the accepted list."""
    data = Layers(spark, data_dir)
    return compliance.find_unknown_types(data.documents, data.accepted_types)


def ingest_counts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Reconcile raw, accepted and rejected row counts per load, including loads without a run."""
    data = Layers(spark, data_dir)
    return profiling.reconcile_load_counts(data.raw, data.runs)


def column_fill_profile(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Profile the completeness of each export field per source to identify optional fields."""
    return profiling.profile_completeness(Layers(spark, data_dir).raw)


def date_parse_audit(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count missing and unparseable dates per batch, including last-updated dates."""
    return profiling.audit_dates(Layers(spark, data_dir).raw)


def reject_categories(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Categorize quarantined rows as unidentifiable or identifiable but incomplete."""
    return validation.categorize_rejects(Layers(spark, data_dir).rejected)


def reject_recovery(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Report whether each quarantined document was corrected in a later export."""
    data = Layers(spark, data_dir)
    return validation.get_reject_recovery_status(data.raw, data.runs)


def approx_distinct_profile(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Estimate distinct document, site and owner counts in raw, per country and overall."""
    return profiling.profile_distinct_counts(Layers(spark, data_dir).raw)


def approx_detection_delay(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Estimate percentiles of issue-to-detection latency in days, to assess polling frequency."""
    data = Layers(spark, data_dir)
    return profiling.estimate_detection_delay(data.documents, data.bronze)
