"""Silver layer: the latest site and document versions, by full rebuild or incremental merge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from sitewatch import schemas
from sitewatch.functions.dates import to_utc_date
from sitewatch.functions.text import json_object
from sitewatch.operators.joins import (
    Keys,
    broadcast_if_small,
    bloom_prefilter,
    touched_by,
    union_all,
)
from sitewatch.operators.ranking import first_per_key
from sitewatch.operators.runs import RUN_ORDER
from sitewatch.operators.validation import AUDIT_SOURCE
from sitewatch.session import scanned_bytes

# The provider's update date comes first, so late-arriving stale rows have no effect. The lineage
# columns break all ties, so deduplication is deterministic regardless of how rows are grouped.
VERSION_ORDER = (
    "last_updated_date DESC NULLS LAST, ingested_at DESC, ingestion_batch_id DESC, "
    "source_file, row_ord"
)
VERSION_ORDER_WITHIN_RUN = "last_updated_date DESC NULLS LAST, source_file, row_ord"
ARRIVAL_ORDER = "ingested_at, ingestion_batch_id"

# Up to this size on disk, sorting the full history is cheaper than scanning it a second time.
SORTED_WHOLE_BYTES = 512 << 20

_DOCUMENT_COLUMN_RENAMES = {
    "doc_ref": "source_document_id",
    "inspection_end_date": "inspection_date",
}
_MATCH_COLUMNS = (*schemas.MATCH, "related_site_id")

# Ingestion time in buckets of about an hour, so it packs into one bigint with the update date.
# A row that ranks ahead of another by VERSION_ORDER never has a lower recency.
_LOAD_PERIOD = f"coalesce(shiftright(unix_micros(ingested_at), 32) + {2**31}, 0)"
_RECENCY = (
    f"coalesce(unix_date(last_updated_date), {-(2**31)}) * {2**32} + {_LOAD_PERIOD}"
)


def latest(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest row per key. Nulls are not filled from older versions."""
    return first_per_key(df, keys, VERSION_ORDER)


def to_site_rows(bronze: DataFrame) -> DataFrame:
    """Conform bronze rows to the silver site schema, marked as unmatched."""
    return bronze.selectExpr(
        *schemas.SITE,
        "string(NULL) AS registry_site_id",
        "'unmatched' AS match_confidence",
        "double(NULL) AS match_score",
        "string(NULL) AS related_site_id",
        *schemas.ORIGIN,
    )


def to_document_rows(bronze: DataFrame) -> DataFrame:
    """Conform bronze rows to the silver document schema shared by all sources."""
    null_columns = dict.fromkeys(("severity", "outcome"), expr("string(NULL)"))
    conformed = bronze.withColumnsRenamed(_DOCUMENT_COLUMN_RENAMES).withColumns(
        null_columns
    )
    return conformed.selectExpr(*schemas.STORED_DOCUMENTS)


def get_latest_sites(bronze: DataFrame) -> DataFrame:
    """Return the latest row per site, including sites missing from later exports.

    Each site has many wide rows, so sorting a large history would spill. In that case, a narrow
    aggregate first finds each latest version's ingestion time to prune most rows before the sort.
    """
    if scanned_bytes(bronze) > SORTED_WHOLE_BYTES:
        latest_version_times = bronze.groupBy("location_id").agg(
            expr(f"max_by(ingested_at, {_RECENCY}) AS ingested_at")
        )
        bronze = bloom_prefilter(
            bronze, latest_version_times, f"location_id, {_LOAD_PERIOD}"
        )
    return to_site_rows(latest(bronze, "location_id"))


def get_latest_documents(bronze: DataFrame) -> DataFrame:
    """Return the latest row per document across all sources."""
    return to_document_rows(latest(bronze, "doc_ref"))


def get_latest_metadata(bronze: DataFrame) -> DataFrame:
    """Return each document's latest fields outside the common schema as one JSON column."""
    common_fields = {*schemas.DOCUMENT, *_DOCUMENT_COLUMN_RENAMES}
    metadata_fields = [
        name for name in schemas.EXPORT_FIELDS if name not in common_fields
    ]
    return latest(bronze, "doc_ref").select(
        "source",
        expr("doc_ref AS source_document_id"),
        json_object(*metadata_fields).alias("source_metadata"),
    )


def union_provider_documents(bronze: DataFrame, audit_bronze: DataFrame) -> DataFrame:
    """Union exports and audits into one row per source and document id. Ids are source-scoped."""
    reports = first_per_key(
        audit_bronze, "report_ref", "received_at DESC, record_id DESC"
    )
    audits = reports.withColumn(
        "last_updated_date", to_utc_date("received_at")
    ).selectExpr(
        f"'{AUDIT_SOURCE}' AS source",
        "report_ref AS source_document_id",
        "report_type AS document_type",
        "location_id",
        "facility_name AS site_name",
        "facility_country AS country",
        "audited_on AS inspection_date",
        "reported_on AS issue_date",
        "last_updated_date",
        "severity",
        "outcome",
    )
    exports = to_document_rows(latest(bronze, ["doc_ref", "source"]))
    return exports.selectExpr(*schemas.DOCUMENT).unionByName(audits)


def find_source_conflicts(bronze: DataFrame) -> DataFrame:
    """Return each source's latest version of a document where it differs from the silver version.

    A source is 'behind' if its version is older. It is 'conflicting' if the update dates are equal,
    so that ingestion order broke the tie. Each window partition has one row per source.
    """
    compared_columns = [
        name
        for name in schemas.DOCUMENT
        if name not in ("source", "source_document_id")
    ]
    silver_version = f"""first(struct(source, {", ".join(compared_columns)}))
                 OVER (PARTITION BY source_document_id ORDER BY {VERSION_ORDER})"""
    diff_exprs = ", ".join(
        f"if({name} <=> chosen.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        to_document_rows(latest(bronze, ["doc_ref", "source"]))
        .withColumn("chosen", expr(silver_version))
        .selectExpr(
            "source_document_id",
            "source",
            "chosen.source AS chosen_source",
            "if(last_updated_date <=> chosen.last_updated_date, 'conflicting', 'behind') AS kind",
            "datediff(chosen.last_updated_date, last_updated_date) AS days_behind",
            f"concat_ws(' ', {diff_exprs}) AS differing_fields",
        )
        .filter("differing_fields <> ''")
    )


def get_document_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter a load's ``get_latest_documents`` rows to those that are new or supersede stored ones.

    Upserting them is equivalent to a full rebuild, regardless of load order.
    """
    key = "source_document_id"
    affected = touched_by(existing, incoming, key).select(
        key, "last_updated_date", *schemas.ORIGIN
    )
    candidates = union_all(incoming, affected.withColumn("is_stored", lit(True)))
    latest_versions = first_per_key(
        candidates, key, f"{VERSION_ORDER}, is_stored NULLS LAST"
    )
    return latest_versions.filter("is_stored IS NULL").drop("is_stored")


def get_site_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter a load's ``get_latest_sites`` rows to those that are new or supersede stored ones.

    If name and country are unchanged, ``change_kind`` is 'kept' and the match is preserved.
    Otherwise it is 'new' or 'changed', and the site is unmatched.
    """
    affected = touched_by(existing, incoming, "location_id")
    previous_struct = f"struct(site_name, country, {', '.join(_MATCH_COLUMNS)})"
    candidates = union_all(
        affected.withColumn("before", expr(previous_struct)), incoming
    )
    before = expr("first(before, true) OVER (PARTITION BY location_id)")
    change_kind = expr("""
        CASE WHEN before IS NULL THEN 'new'
             WHEN before.site_name = site_name AND before.country = country THEN 'kept'
             ELSE 'changed' END""")
    match_exprs = {
        n: expr(f"if(change_kind = 'kept', before.{n}, {n})") for n in _MATCH_COLUMNS
    }
    flagged = candidates.withColumns(
        {"is_stored": isnotnull("before"), "before": before}
    )
    latest_versions = first_per_key(
        flagged, "location_id", f"{VERSION_ORDER}, is_stored DESC"
    )
    changes = latest_versions.filter("NOT is_stored").withColumn(
        "change_kind", change_kind
    )
    return changes.withColumns(match_exprs).drop("before", "is_stored")


def count_site_merge_outcomes(
    existing: DataFrame, bronze: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count inserted, replaced and ignored (stale) sites per run, as if merged one at a time."""
    incoming = bronze.groupBy("location_id", "ingested_at", "ingestion_batch_id").agg(
        expr("max(last_updated_date) AS last_updated_date")
    )
    # Existing sites get a null batch id and timestamp, so they sort before all runs.
    affected = touched_by(
        existing.select("location_id", "last_updated_date"), bronze, "location_id"
    )
    versions = union_all(incoming, affected)
    window = f"(PARTITION BY location_id ORDER BY {ARRIVAL_ORDER})"
    actions = versions.selectExpr(
        "ingestion_batch_id",
        "ingested_at AS run_ts",
        f"""CASE WHEN row_number() OVER {window} = 1 THEN 'inserted'
                 WHEN last_updated_date <=> max(last_updated_date) OVER {window} THEN 'replaced'
                 ELSE 'ignored' END AS action""",
    )
    count_exprs = [
        expr(f"count_if(action = '{action}') AS {action}_sites")
        for action in ("inserted", "replaced", "ignored")
    ]
    cumulative_inserts = f"sum(inserted_sites) OVER (ORDER BY {RUN_ORDER})"
    return (
        union_all(actions, runs.select("ingestion_batch_id", "run_ts"))
        .groupBy("ingestion_batch_id", "run_ts")
        .agg(*count_exprs)
        .filter("ingestion_batch_id IS NOT NULL")
        .withColumn("total_sites", existing.count() + expr(cumulative_inserts))
        .drop("run_ts")
    )


def run_marks(bronze: DataFrame) -> DataFrame:
    """Return the maximum update date of each run."""
    per_run = bronze.groupBy("ingestion_batch_id", "source", "ingested_at")
    return per_run.agg(expr("max(last_updated_date) AS newest_update"))


def filter_by_high_water_mark(bronze: DataFrame, marks: DataFrame) -> DataFrame:
    """Drop rows older than their source's high-water mark from earlier runs. Keep undated rows."""
    earlier_runs = f"""PARTITION BY source ORDER BY {ARRIVAL_ORDER}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    high_water_marks = marks.selectExpr(
        "ingestion_batch_id",
        f"max(newest_update) OVER ({earlier_runs}) AS high_water_mark",
    )
    joined = bronze.join(
        broadcast_if_small(high_water_marks, bound=marks), "ingestion_batch_id"
    )
    return joined.filter("coalesce(last_updated_date >= high_water_mark, true)")
