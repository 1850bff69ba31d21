"""Data profiling for the raw history. Each profile scans it once and shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, datediff, expr, lit

from sitewatch import schemas
from sitewatch.functions.dates import iso_day, to_utc_date
from sitewatch.operators.joins import union_all
from sitewatch.operators.lifecycle import get_first_observations
from sitewatch.operators.runs import RUN_KEY
from sitewatch.operators.validation import EXPORT_RULES

# 2^14 registers per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def reconcile_load_counts(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile raw row counts with valid and rejected counts per batch and source."""
    row_counts = raw.groupBy(*RUN_KEY).agg(
        expr("count(*) AS rows"), count_if(EXPORT_RULES.is_valid()).alias("valid")
    )
    return (
        union_all(row_counts, runs.select(*RUN_KEY, "run_ts"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("max(run_ts) AS run_ts"),
            expr("coalesce(sum(rows), 0) AS raw_rows"),
            expr("coalesce(sum(valid), 0) AS valid"),
        )
        .selectExpr(
            *RUN_KEY,
            "run_ts",
            "raw_rows",
            "if(run_ts IS NULL, 0, valid) AS valid_rows",
            "if(run_ts IS NULL, 0, raw_rows - valid) AS rejected_rows",
        )
    )


def profile_completeness(raw: DataFrame) -> DataFrame:
    """Compute the non-null count, blank count and fill rate per source and export field."""
    metrics = {
        "total_rows": "count(*)",
        "filled_rows": "count({name})",
        "blank_rows": "count_if(trim({name}) = '')",
    }
    profile = _aggregate_per_column(raw, "source", schemas.EXPORT_FIELDS, metrics)
    return profile.withColumn("fill_rate", expr("filled_rows / total_rows"))


def audit_dates(raw: DataFrame) -> DataFrame:
    """Report null, parseable and unparseable counts and the date range per batch and date field."""
    parsed = raw.withColumns(
        {f"{name}_day": iso_day(name) for name in schemas.DATE_FIELDS}
    )
    metrics = {
        "null_rows": "count(*) - count({name})",
        "readable_rows": "count({name}_day)",
        "unreadable_rows": "count({name}) - count({name}_day)",
        "earliest": "min({name}_day)",
        "latest": "max({name}_day)",
    }
    return _aggregate_per_column(
        parsed, "ingestion_batch_id", schemas.DATE_FIELDS, metrics
    )


def _aggregate_per_column(
    df: DataFrame, group_col: str, columns: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Compute the metrics for all columns in one aggregation, then unpivot the columns to rows."""
    template = ", ".join(f"{sql} AS {metric}" for metric, sql in metrics.items())
    struct_exprs = [
        f"struct('{name}' AS column_name, {template.format(name=name)})"
        for name in columns
    ]
    aggregated = df.groupBy(group_col).agg(
        expr(f"array({', '.join(struct_exprs)}) AS lines")
    )
    return aggregated.selectExpr(group_col, "inline(lines)")


def profile_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct documents, sites and organisations per country and overall with HLL sketches."""
    metric_columns = {
        "documents": "doc_ref",
        "sites": "location_id",
        "organisations": "organisation_id",
    }
    # Sketches ignore empty strings, so prefix every value to make sure they are counted.
    sketches = raw.groupBy("country").agg(
        expr("count(*) AS raw_rows"),
        *(
            expr(f"hll_sketch_agg(concat('=', {column}), {SKETCH_BITS}) AS {name}")
            for name, column in metric_columns.items()
        ),
    )
    overall = sketches.selectExpr(
        "'all' AS grain",
        "coalesce(sum(raw_rows), 0) AS raw_rows",
        *(f"hll_union_agg({name}, true) AS {name}" for name in metric_columns),
    )
    combined = union_all(sketches.withColumn("grain", lit("country")), overall)
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of values.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in metric_columns
    )
    return combined.selectExpr("grain", "country", "raw_rows", *estimates)


def estimate_detection_delay(documents: DataFrame, bronze: DataFrame) -> DataFrame:
    """Estimate percentiles of the days from issue to first observation, per document type."""
    percentiles = (
        f"percentile_approx(delay, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        documents.join(get_first_observations(bronze), "source_document_id")
        .withColumn("delay", datediff(to_utc_date("first_seen_at"), "issue_date"))
        .groupBy("document_type")
        .agg(expr("count(*) AS documents"), expr(f"{percentiles} AS days"))
        .selectExpr(
            "document_type",
            "documents",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )
