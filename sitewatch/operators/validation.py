"""Split provider data into valid, typed rows and quarantined rows. Invalid rows never raise."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    split,
    struct,
    when,
)

from sitewatch import schemas
from sitewatch.functions.dates import day_first_day, iso_day, to_utc_date
from sitewatch.functions.text import json_object
from sitewatch.operators.joins import all_present
from sitewatch.operators.runs import with_run

AUDIT_SOURCE = "audit"

# Fields required to link a row to a site and a document.
IDENTIFYING_FIELDS = ("location_id", "doc_ref")


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for one provider. Only nulls count as missing, not empty or blank text."""

    fields: tuple[str, ...]
    required: tuple[str, ...]
    required_dates: tuple[str, ...]
    optional_dates: tuple[str, ...]
    parse_date: Callable[[str], Column]

    def is_valid(self) -> Column:
        """Return a predicate that is true if and only if ``reasons`` is empty."""
        has_required = expr(all_present(self.required))
        date_checks = (isnotnull(self.parse_date(name)) for name in self.required_dates)
        return reduce(and_, date_checks, has_required)

    def reasons(self) -> Column:
        """Return a row's validation failures as a space-separated string."""
        null_errors = [
            expr(f"if({name} IS NULL, '{name}', NULL)") for name in self.required
        ]
        date_errors = [
            when(
                isnull(self.parse_date(name)),
                expr(f"if({name} IS NULL, '{name}_null', '{name}_invalid')"),
            )
            for name in self.required_dates
        ]
        return concat_ws(" ", *null_errors, *date_errors)

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the date columns. Unparseable values become null."""
        date_columns = self.required_dates + self.optional_dates
        return df.withColumns({name: self.parse_date(name) for name in date_columns})

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows with their dates parsed."""
        date_columns = self.required_dates + self.optional_dates
        parsed = struct(*(self.parse_date(name).alias(name) for name in date_columns))
        # The generator blocks predicate pushdown, which would duplicate the parsing in the filter.
        typed = df.filter(all_present(self.required)).select(
            *(name for name in df.columns if name not in date_columns),
            inline(array(parsed)),
        )
        return typed.filter(all_present(self.required_dates)).select(*df.columns)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return invalid rows with a ``rejection_reason`` and the original text as ``raw_row``."""
        rejection_columns = {
            "raw_row": json_object(*self.fields),
            "rejection_reason": self.reasons(),
        }
        return df.filter(~self.is_valid()).withColumns(rejection_columns)


EXPORT_RULES = ValidationRules(
    fields=schemas.EXPORT_FIELDS,
    required=("location_id", "doc_ref", "site_name", "country", "document_type"),
    required_dates=("inspection_end_date", "issue_date"),
    optional_dates=("last_updated_date",),
    parse_date=iso_day,
)

AUDIT_RULES = ValidationRules(
    fields=schemas.AUDIT_FIELDS,
    required=("report_ref", "facility_name", "facility_country", "report_type"),
    required_dates=("audited_on", "reported_on"),
    optional_dates=(),
    parse_date=day_first_day,
)


def valid_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs' valid, typed rows for bronze, with the run timestamp as ``ingested_at``."""
    valid = EXPORT_RULES.accepted(with_run(raw, runs))
    return valid.selectExpr(*raw.columns, "run_ts AS ingested_at")


def get_rejected_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs' invalid rows in the quarantine schema."""
    rejected = EXPORT_RULES.rejected(with_run(raw, runs))
    return rejected.withColumnRenamed("run_ts", "rejected_at").selectExpr(
        *schemas.REJECTED
    )


def validate_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the runs' valid and invalid rows, with parsed dates and an ``is_valid`` flag."""
    return EXPORT_RULES.typed(
        with_run(raw, runs).withColumn("is_valid", EXPORT_RULES.is_valid())
    )


def get_valid_audit_records(records: DataFrame) -> DataFrame:
    """Return the valid audit records with their dates parsed."""
    return AUDIT_RULES.accepted(records)


def get_rejected_audit_records(records: DataFrame) -> DataFrame:
    """Return invalid audit records in the quarantine schema, with one batch per received date."""
    date_suffix = replace(to_utc_date("received_at").cast("string"), lit("-"))
    lineage = {
        "source": lit(AUDIT_SOURCE),
        "ingestion_batch_id": concat(lit(f"{AUDIT_SOURCE}_"), date_suffix),
        "source_file": lit("audit_records"),
        "row_ord": col("record_id"),
        "rejected_at": col("received_at"),
    }
    return (
        AUDIT_RULES.rejected(records).withColumns(lineage).selectExpr(*schemas.REJECTED)
    )


def categorize_rejects(rejected: DataFrame) -> DataFrame:
    """Label rejected rows 'identification' if an identifying field is missing, else 'utility'."""
    reasons = split("rejection_reason", " ")
    id_failure_count = size(array_intersect(reasons, lit(list(IDENTIFYING_FIELDS))))
    return rejected.select(
        *schemas.ROW_KEY,
        when(id_failure_count > 0, "identification")
        .otherwise("utility")
        .alias("category"),
        id_failure_count.alias("identification_failures"),
        (size(reasons) - id_failure_count).alias("utility_failures"),
    )


def get_reject_recovery_status(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether each document that was ever quarantined has since received a valid row."""
    status = """CASE WHEN last_valid_at IS NULL THEN 'never_valid'
                     WHEN last_valid_at >= last_rejected_at THEN 'recovered'
                     ELSE 'failing' END"""
    return (
        validate_rows(raw.filter("doc_ref IS NOT NULL"), runs)
        .groupBy("doc_ref")
        .agg(
            expr("count_if(NOT is_valid) AS rejected_rows"),
            expr("max(run_ts) FILTER (WHERE NOT is_valid) AS last_rejected_at"),
            expr("max(run_ts) FILTER (WHERE is_valid) AS last_valid_at"),
        )
        .filter("rejected_rows > 0")
        .withColumn("status", expr(status))
    )
