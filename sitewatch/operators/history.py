"""Site and document history: SCD type 2, snapshot diffs and retention."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit, when

from sitewatch import schemas
from sitewatch.functions.dates import to_utc_date
from sitewatch.operators.joins import as_of_join
from sitewatch.operators.ranking import first_per_key
from sitewatch.operators.runs import RUN_ORDER, build_snapshot_calendar, with_run
from sitewatch.operators.validation import EXPORT_RULES, validate_rows, valid_rows
from sitewatch.operators.versions import VERSION_ORDER_WITHIN_RUN, latest


def site_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD type 2 site history, each version valid over a half-open range of update dates.

    Rows are first deduplicated per site and date, so window size is bounded by the number of dates.
    """
    dated = bronze.filter("last_updated_date IS NOT NULL")
    daily = latest(dated, ["location_id", "last_updated_date"])
    attributes = f"struct({', '.join(schemas.SITE_ATTRIBUTES)})"
    date_window = "(PARTITION BY location_id ORDER BY last_updated_date)"
    is_new_version = expr(f"NOT {attributes} <=> lag({attributes}) OVER {date_window}")
    return (
        daily.withColumn("starts_version", is_new_version)
        .filter("starts_version")
        .selectExpr(
            "location_id",
            *schemas.SITE_ATTRIBUTES,
            "last_updated_date AS valid_from",
            f"lead(last_updated_date) OVER {date_window} AS valid_to",
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def sites_at_inspection(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Join each document to the version of its site that was valid on the inspection date."""
    inspections = documents.select(
        "source_document_id", "location_id", "inspection_date"
    )
    versions = history.selectExpr(
        "location_id",
        "valid_from AS inspection_date",
        "valid_from",
        "organisation_id",
        "site_name",
        "address_1",
        "country",
    )
    return as_of_join(inspections, versions, "location_id", "inspection_date")


def snapshot_changes(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed between consecutive full snapshots.

    A document whose only row is invalid still counts as present, but its fields are not compared.
    """
    validated = validate_rows(
        raw.filter("doc_ref IS NOT NULL"), runs.filter("is_full_snapshot")
    )
    deduplicated = first_per_key(
        validated,
        ["doc_ref", "ingestion_batch_id"],
        f"is_valid DESC, {VERSION_ORDER_WITHIN_RUN}",
    )
    fields = f"if(is_valid, struct({', '.join(schemas.EXPORT_FIELDS)}), NULL)"
    run_window = f"(PARTITION BY doc_ref ORDER BY {RUN_ORDER})"
    changed_fields = ", ".join(
        f"if(fields.{name} <=> old_fields.{name}, NULL, '{name}')"
        for name in schemas.EXPORT_FIELDS
    )
    compared = (
        deduplicated.selectExpr(
            "doc_ref", "run_ts", "ingestion_batch_id", f"{fields} AS fields"
        )
        .selectExpr(
            "*",
            f"lag(fields) OVER {run_window} AS old_fields",
            f"lag(ingestion_batch_id) OVER {run_window} AS listed_before",
            f"lead(ingestion_batch_id) OVER {run_window} AS listed_after",
        )
        .join(build_snapshot_calendar(raw, runs), "ingestion_batch_id")
        .selectExpr(
            "doc_ref",
            "ingestion_batch_id AS this",
            "previous_snapshot.ingestion_batch_id AS before",
            "next_snapshot.ingestion_batch_id AS after",
            "listed_before",
            "listed_after",
            f"""if(fields IS NULL OR old_fields IS NULL, '', concat_ws(' ', {changed_fields}))
                AS differing""",
        )
    )
    added_or_changed_expr = """CASE WHEN NOT listed_before <=> before THEN 'added'
                         WHEN differing <> '' THEN 'changed' END"""
    removed_expr = "if(listed_after <=> after, NULL, 'removed')"
    changes = compared.selectExpr(
        "doc_ref",
        "differing",
        f"""stack(2, this, before, {added_or_changed_expr}, after, this, {removed_expr})
            AS (ingestion_batch_id, previous_batch_id, change_kind)""",
    )
    return changes.filter("change_kind IS NOT NULL").selectExpr(
        "ingestion_batch_id",
        "previous_batch_id",
        "doc_ref",
        "change_kind",
        "if(change_kind = 'changed', differing, NULL) AS changed_fields",
    )


def apply_retention(raw: DataFrame, runs: DataFrame, cutoff: date | None) -> DataFrame:
    """Drop raw rows from runs before ``cutoff``, except those the silver layer depends on."""
    bronze = valid_rows(raw, runs)
    row_keys = [
        latest(bronze, key).select(*schemas.ROW_KEY)
        for key in ("location_id", "doc_ref")
    ]
    tagged = add_retention_reasons(raw, runs, cutoff)
    expired = tagged.filter("keep_reason = 'current'")
    current = expired.join(
        row_keys[0].union(row_keys[1]), list(schemas.ROW_KEY), "left_semi"
    )
    return (
        tagged.filter("keep_reason <> 'current'")
        .unionByName(current)
        .selectExpr(*schemas.RAW)
    )


def add_retention_reasons(
    retained: DataFrame, runs: DataFrame, cutoff: date | None
) -> DataFrame:
    """Add the ``keep_reason`` and ``in_bronze`` columns to retained raw rows."""
    has_run = isnotnull("run_ts")
    is_recent = to_utc_date("run_ts") >= lit(cutoff)
    return with_run(retained, runs, "left").withColumns(
        {
            "keep_reason": when(~has_run, "no_run")
            .when(is_recent, "recent")
            .otherwise("current"),
            "in_bronze": has_run & EXPORT_RULES.is_valid(),
        }
    )
