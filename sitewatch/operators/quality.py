"""Data quality checks. Each reports its violations and never raises on bad data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sitewatch import schemas
from sitewatch.functions.text import text_literal
from sitewatch.operators.joins import union_all
from sitewatch.operators.validation import EXPORT_RULES

KNOWN_DOCUMENT_TYPES = (schemas.CERTIFICATE, schemas.REPORT)
NOTIFICATION_STATUSES = ("pending", "sent", "failed")

# Rows in the same batch are duplicates if they match on all of these fields.
REQUIRED_FIELDS = EXPORT_RULES.required + EXPORT_RULES.required_dates

# The standard checks, by table. A key must be unique and not null.
_TABLE_KEYS = {
    "sites": "location_id",
    "documents": "source_document_id",
    "registry": "registry_site_id",
    "alerts": "source_document_id",
}
_NOT_NULL_COLUMNS = {
    "raw": ("source", "ingestion_batch_id"),
    "bronze": EXPORT_RULES.required,
    "rejected": ("source", "ingestion_batch_id", "raw_row", "rejection_reason"),
    "sites": ("site_name",),
    "documents": ("document_type",),
    "compliance": ("registry_site_id",),
}


def find_null_cells(
    table: DataFrame, row_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row key and ``column_name`` of each null value in ``columns``."""
    null_name_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in columns
    )
    violations = table.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return violations.selectExpr(
        *row_key, f"explode(array_compact(array({null_name_exprs}))) AS column_name"
    )


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values with their ``occurrences``."""
    values = table.selectExpr(f"string({column}) AS repeated_value").dropna()
    return _count_occurrences(values).filter("occurrences > 1")


def unaccepted_values(
    table: DataFrame, column: str, allowed: Sequence[str], where: str | Column = "true"
) -> DataFrame:
    """Count each non-null value not in ``allowed``, among the rows matching ``where``."""
    violations = table.filter(where).filter(~col(column).isin(*allowed))
    return _count_occurrences(violations.selectExpr(f"string({column}) AS found_value"))


def batch_duplicates(bronze: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Find duplicate rows within the given batch, or within each batch if none is given."""
    batch_rows = (
        bronze
        if batch_id is None
        else bronze.filter(col("ingestion_batch_id") == batch_id)
    )
    grouped = batch_rows.groupBy("ingestion_batch_id", *REQUIRED_FIELDS)
    return grouped.agg(expr("count(*) AS duplicate_count")).filter(
        "duplicate_count > 1"
    )


def _count_occurrences(values: DataFrame) -> DataFrame:
    return values.groupBy(*values.columns).agg(expr("count(*) AS occurrences"))


@dataclass(frozen=True)
class Check:
    """A data quality check that produces one row of the quality report.

    Rows matching the ``suspect`` predicate are grouped by ``value``; both are SQL expressions.
    ``measure`` selects what counts as a failure: all matching rows ('rows'), their distinct values
    ('values'), or only the duplicated values ('repeats').
    """

    table: str
    column: str
    name: str
    severity: str
    suspect: str
    value: str
    measure: str

    @classmethod
    def not_null(cls, table: str, column: str, severity: str = "error") -> "Check":
        """Create a check that counts rows where the column is null."""
        return cls(
            table, column, "not_null", severity, f"{column} IS NULL", "''", "rows"
        )

    @classmethod
    def unique(cls, table: str, column: str, severity: str = "error") -> "Check":
        """Create a check that counts duplicated non-null values."""
        return cls(
            table,
            column,
            "unique",
            severity,
            f"{column} IS NOT NULL",
            column,
            "repeats",
        )

    @classmethod
    def accepted_values(
        cls, table: str, column: str, allowed: Sequence[str], severity: str = "warn"
    ) -> "Check":
        """Create a check that counts distinct non-null values not in ``allowed``."""
        not_allowed = f"{column} NOT IN ({', '.join(map(text_literal, allowed))})"
        return cls(
            table, column, "accepted_values", severity, not_allowed, column, "values"
        )

    @classmethod
    def batch_duplicates(
        cls, table: str, batch_id: str | None, severity: str = "error"
    ) -> "Check":
        """Create a check that counts rows duplicated within one batch."""
        in_batch = f"ingestion_batch_id = {text_literal(batch_id)}"
        row_key = f"to_json(struct({', '.join(REQUIRED_FIELDS)}))"
        return cls(
            table, "*", "batch_duplicates", severity, in_batch, row_key, "repeats"
        )


def build_standard_checks(batch_id: str | None) -> list[Check]:
    """Build the 26 checks applied after every run. ``batch_id`` scopes the batch duplicate check."""
    return [
        *(Check.unique(table, key) for table, key in _TABLE_KEYS.items()),
        *(Check.not_null(table, key) for table, key in _TABLE_KEYS.items()),
        *(
            Check.not_null(table, column)
            for table, columns in _NOT_NULL_COLUMNS.items()
            for column in columns
        ),
        Check.accepted_values("documents", "document_type", KNOWN_DOCUMENT_TYPES),
        Check.accepted_values("compliance", "document_type", KNOWN_DOCUMENT_TYPES),
        Check.accepted_values("alerts", "notification_status", NOTIFICATION_STATUSES),
        Check.batch_duplicates("bronze", batch_id),
    ]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures``. All checks share the same two shuffles."""
    # One scan per table, except that a single-batch check gets its own scan of just that batch.
    checks_by_scan = defaultdict(dict)
    for check_id, check in enumerate(checks):
        checks_by_scan[check.table, check.name == "batch_duplicates"][check_id] = check
    candidates = union_all(
        *(
            _find_candidate_violations(tables[table], group)
            for (table, _), group in checks_by_scan.items()
        )
    )
    totals = (
        _count_occurrences(candidates)
        .groupBy("number")
        .agg(
            expr("sum(occurrences) AS rows"),
            expr("count(*) AS values"),
            expr("count_if(occurrences > 1) AS repeats"),
        )
    )
    check_metadata = [
        {
            "number": check_id,
            "table_name": check.table,
            "column_name": check.column,
            "check_name": check.name,
            "severity": check.severity,
            "measure": check.measure,
        }
        for check_id, check in enumerate(checks)
    ]
    failures_expr = (
        "CASE measure WHEN 'rows' THEN rows WHEN 'values' THEN values ELSE repeats END"
    )
    return (
        candidates.sparkSession.createDataFrame(pa.Table.from_pylist(check_metadata))
        .join(totals, "number", "left")
        .withColumn("failures", expr(f"coalesce({failures_expr}, 0)"))
        .withColumn("passed", expr("failures = 0"))
        .selectExpr(*schemas.QUALITY_REPORT)
    )


def _find_candidate_violations(
    table: DataFrame, checks: Mapping[int, Check]
) -> DataFrame:
    check_exprs = ", ".join(
        f"if({check.suspect}, struct({check_id} AS number, string({check.value}) AS value), NULL)"
        for check_id, check in checks.items()
    )
    candidates = table.filter(
        " OR ".join(f"({check.suspect})" for check in checks.values())
    )
    return candidates.selectExpr(f"inline(array({check_exprs}))").filter(
        "number IS NOT NULL"
    )
