"""Non-compliance report lifecycle: detected, resolved when absent from a full export, reissued.

Runs are not replayed one by one. A document's observations are split into segments, each closed by
the first full snapshot that omits it. A segment contains an episode if the document is a report at
any point in it. Rows are first deduplicated per document and run, so every window partition here is
bounded by the number of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from sitewatch import schemas
from sitewatch.functions.dates import to_utc_date
from sitewatch.functions.text import stable_id
from sitewatch.operators.joins import (
    as_of_join,
    lookup,
    touched_by,
    union_all,
    filter_by_keys,
)
from sitewatch.operators.matching import with_registry_id
from sitewatch.operators.ranking import first_per_key, number_in_order
from sitewatch.operators.runs import RUN_STRUCT, build_snapshot_calendar
from sitewatch.operators.validation import validate_rows
from sitewatch.operators.versions import VERSION_ORDER_WITHIN_RUN

DETECTED = "ncr_detected"
RESOLVED = "ncr_resolved"

_STATUS_EXPR = "if(active_ncr_count > 0, 'non_compliant', 'compliant')"
_TRACKED_STATE_COLUMNS = "last_updated_date, last_seen, finding, open_detection"
_RUN_WINDOW = "(PARTITION BY doc_ref ORDER BY run, version)"
_CUMULATIVE_WINDOW = (
    "(PARTITION BY doc_ref ORDER BY run, version ROWS UNBOUNDED PRECEDING)"
)


def find_episodes(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per detection in the full history, with the run that resolved it, if any."""
    observations = _build_observations(
        filter_by_keys(raw, _get_report_refs(raw).distinct(), "doc_ref"), runs
    )
    return segments_to_episodes(
        _build_segments(
            _flag_detections(observations), build_snapshot_calendar(raw, runs)
        )
    )


def extend_segments(tracked: DataFrame, raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the segments of all reports from their ``tracked`` state and raw rows of later runs.

    The state is treated as an extra observation. Already processed observations are ignored, so
    loads are idempotent. The exception is a run with a new row that makes the document a report.
    """
    tracked_refs = tracked.filter("last_seen IS NOT NULL").select("doc_ref")
    report_refs = tracked_refs.union(_get_report_refs(raw)).distinct()
    state = lookup(tracked, report_refs, "doc_ref", "left_semi").selectExpr(
        "doc_ref",
        "last_seen",
        "last_seen AS run",
        "struct(last_updated_date, last_seen AS run, finding) AS version",
        "open_detection",
    )
    observations = union_all(
        _build_observations(filter_by_keys(raw, report_refs, "doc_ref"), runs), state
    )
    known_version = expr(
        "max(if(last_seen IS NULL, NULL, version)) OVER (PARTITION BY doc_ref)"
    )
    became_report = "run = known.run AND known.finding IS NULL AND version > known"
    pending = observations.withColumn("known", known_version).filter(
        f"known IS NULL OR last_seen IS NOT NULL OR run > known.run OR ({became_report})"
    )
    detection = expr("if(last_seen IS NULL, detection, open_detection)")
    flagged = _flag_detections(pending).withColumn("detection", detection)
    return _build_segments(flagged, build_snapshot_calendar(raw, runs))


def get_latest_update_dates(bronze: DataFrame) -> DataFrame:
    """Return the latest ``last_updated_date`` for each document."""
    return bronze.groupBy("doc_ref").agg(
        expr("max(last_updated_date) AS last_updated_date")
    )


def get_tracked_state_changes(
    tracked: DataFrame, updates: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the tracked states a load changes, given its ``get_latest_update_dates`` and segments.

    A report stores its last observation, current finding and open detection. Other documents need
    only their update date, which is used to evaluate late-arriving rows that mark them as reports.
    """
    format_report_state = "struct(last_seen, finding, {} AS open_detection)".format
    reports = segments.filter("is_last").selectExpr(
        "doc_ref",
        f"{format_report_state('if(closing IS NULL, detection, NULL)')} AS report",
    )
    incoming = union_all(updates, reports)
    stored = touched_by(tracked, incoming, "doc_ref").selectExpr(
        "doc_ref", "last_updated_date", f"struct({_TRACKED_STATE_COLUMNS}) AS before"
    )
    aggs = (
        F.max(name).alias(name) for name in ("last_updated_date", "report", "before")
    )
    states = (
        union_all(incoming, stored)
        .groupBy("doc_ref")
        .agg(*aggs)
        .selectExpr("*", "report.*")
    )
    return states.filter(f"NOT before <=> struct({_TRACKED_STATE_COLUMNS})").drop(
        "report", "before"
    )


def segments_to_episodes(segments: DataFrame) -> DataFrame:
    """Return one episode for each segment that contains a detection."""
    return segments.filter("detection IS NOT NULL").selectExpr(
        "doc_ref AS source_document_id",
        "detection.finding.*",
        "detection.run.ingestion_batch_id AS detected_in_batch_id",
        "detection.run.run_ts AS detected_at",
        "closing.ingestion_batch_id AS resolved_in_batch_id",
        "closing.run_ts AS resolved_at",
    )


def _get_report_refs(raw: DataFrame) -> DataFrame:
    return raw.filter(f"document_type = '{schemas.REPORT}'").select("doc_ref")


def _build_observations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per document and run. Invalid rows count as present, with a null version."""
    validated = validate_rows(raw.filter("doc_ref IS NOT NULL"), runs)
    deduplicated = first_per_key(
        validated,
        ["doc_ref", "ingestion_batch_id"],
        f"is_valid DESC, {VERSION_ORDER_WITHIN_RUN}",
    )
    is_report = f"document_type = '{schemas.REPORT}'"
    finding = f"if({is_report}, struct(location_id, country, issue_date), NULL)"
    version = f"struct(last_updated_date, {RUN_STRUCT} AS run, {finding} AS finding)"
    return deduplicated.selectExpr(
        "doc_ref", f"{RUN_STRUCT} AS run", f"if(is_valid, {version}, NULL) AS version"
    )


def _flag_detections(observations: DataFrame) -> DataFrame:
    """Flag the valid observations after which the document's current version is a report."""
    current = observations.withColumn(
        "current", expr(f"max(version) OVER {_CUMULATIVE_WINDOW}")
    )
    is_detection = "version IS NOT NULL AND current.finding IS NOT NULL"
    detection = expr(f"if({is_detection}, struct(run, current.finding), NULL)")
    return current.withColumn("detection", detection)


def _build_segments(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    return (
        observations.withColumn("ingestion_batch_id", col("run.ingestion_batch_id"))
        .join(calendar, "ingestion_batch_id")
        .withColumn("was_missed", expr(f"lag(next_snapshot) OVER {_RUN_WINDOW} < run"))
        .withColumn("is_last", expr(f"lead(run) OVER {_RUN_WINDOW} IS NULL"))
        .withColumn("stretch", expr(f"count_if(was_missed) OVER {_CUMULATIVE_WINDOW}"))
        .groupBy("doc_ref", "stretch")
        .agg(
            expr("min(detection) AS detection"),
            expr("max_by(next_snapshot, run) AS closing"),
            expr("max(run) AS last_seen"),
            expr("max_by(current.finding, run) AS finding"),
            expr("any(is_last) AS is_last"),
        )
    )


def episodes_to_events(episodes: DataFrame) -> DataFrame:
    """Unpivot episodes into detection and resolution events, both with the detection's values."""
    return episodes.selectExpr(
        "source_document_id",
        "location_id",
        "country",
        "issue_date",
        f"""stack(2, '{DETECTED}', detected_at, detected_in_batch_id,
                     '{RESOLVED}', resolved_at, resolved_in_batch_id)
            AS (event_type, event_timestamp, detected_in_batch_id)""",
    ).filter("event_timestamp IS NOT NULL")


def to_log_entries(
    events: DataFrame, event_log: DataFrame, registry: DataFrame
) -> DataFrame:
    """Convert events to log entries. A detection after any resolution at its site is a reissue."""
    first_resolutions = (
        union_all(events, event_log)
        .filter(f"event_type = '{RESOLVED}'")
        .groupBy("location_id")
        .agg(expr("min(event_timestamp) AS first_resolution"))
    )
    is_reissued = (
        f"event_type = '{DETECTED}' AND (event_timestamp > first_resolution) IS TRUE"
    )
    return (
        lookup(with_registry_id(events, registry), first_resolutions, "location_id")
        .withColumn("event_id", stable_id("source_document_id", "detected_in_batch_id"))
        .withColumn("is_reissued", expr(is_reissued))
        .selectExpr(*schemas.EVENTS)
    )


def event_log_to_episodes(event_log: DataFrame) -> DataFrame:
    """Rebuild episodes from a log in which each document's detections and resolutions alternate."""
    run_window = "(PARTITION BY source_document_id ORDER BY event_timestamp, detected_in_batch_id)"
    paired = event_log.selectExpr(
        "source_document_id",
        "location_id",
        "country",
        "issue_date",
        "event_type",
        "detected_in_batch_id",
        "event_timestamp AS detected_at",
        f"lead(detected_in_batch_id) OVER {run_window} AS resolved_in_batch_id",
        f"lead(event_timestamp) OVER {run_window} AS resolved_at",
    )
    return paired.filter(f"event_type = '{DETECTED}'").drop("event_type")


def find_next_certificates(documents: DataFrame) -> DataFrame:
    """Join each report to the first certificate issued to its site on a later date."""
    reports = documents.filter(f"document_type = '{schemas.REPORT}'")
    certificates = (
        documents.filter(f"document_type = '{schemas.CERTIFICATE}'")
        .groupBy("location_id", "issue_date")
        .agg(expr("min(source_document_id) AS certificate_id"))
        .withColumn("resolved_date", col("issue_date"))
    )
    report_dates = reports.select("source_document_id", "location_id", "issue_date")
    resolved = as_of_join(
        report_dates, certificates, "location_id", "issue_date", forward=True
    )
    return resolved.withColumn(
        "days_to_resolve", datediff("resolved_date", "issue_date")
    )


def get_first_observations(bronze: DataFrame) -> DataFrame:
    """Return the earliest ingestion time of a valid row for each document."""
    by_document = bronze.groupBy(expr("doc_ref AS source_document_id"))
    return by_document.agg(expr("min(ingested_at) AS first_seen_at"))


def close_episodes(
    episodes: DataFrame, documents: DataFrame, observations: DataFrame
) -> DataFrame:
    """Close each episode on report withdrawal or a new certificate, whichever was observed first.

    Both use run timestamps, since a certificate's issue date may precede the detection.
    """
    first_seen = observations.withColumnRenamed("source_document_id", "certificate_id")
    certified = lookup(
        find_next_certificates(documents), first_seen, "certificate_id", "inner"
    )
    certificate_times = certified.select("source_document_id", "first_seen_at")
    certified_at = (
        "if(first_seen_at IS NULL, NULL, greatest(first_seen_at, detected_at))"
    )
    return episodes.join(certificate_times, "source_document_id", "left").selectExpr(
        "source_document_id",
        "detected_in_batch_id",
        "location_id",
        "detected_at",
        f"least(resolved_at, {certified_at}) AS resolved_at",
        f"""CASE WHEN resolved_at = least(resolved_at, {certified_at}) THEN 'absence'
                 WHEN first_seen_at IS NOT NULL THEN 'certificate' END AS resolved_by""",
    )


def get_resolutions_with_status(episodes: DataFrame) -> DataFrame:
    """Return each resolved episode with its site's active report count and status at that time.

    Count deltas are summed per site and run first, so each window partition has one row per run.
    """
    deltas = episodes.selectExpr(
        "location_id",
        "stack(2, detected_at, 1, resolved_at, -1) AS (resolved_at, step)",
    )
    active_counts = (
        deltas.filter("resolved_at IS NOT NULL")
        .groupBy("location_id", "resolved_at")
        .agg(expr("sum(step) AS step"))
        .selectExpr(
            "location_id",
            "resolved_at",
            "sum(step) OVER (PARTITION BY location_id ORDER BY resolved_at) AS active_ncr_count",
        )
    )
    resolved = lookup(episodes, active_counts, ["location_id", "resolved_at"], "inner")
    return resolved.withColumn("site_status", expr(_STATUS_EXPR))


def with_episode_dates(episodes: DataFrame) -> DataFrame:
    """Add the UTC date columns ``detected_on`` and ``resolved_on``."""
    dates = {
        "detected_on": to_utc_date("detected_at"),
        "resolved_on": to_utc_date("resolved_at"),
    }
    return episodes.withColumns(dates)


def site_status(sites: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each site's current status and non-compliance statistics."""
    site_stats = (
        with_episode_dates(episodes)
        .groupBy("location_id")
        .agg(
            expr("count_if(resolved_on IS NULL) AS active_ncr_count"),
            expr("count(*) AS total_ncr_count"),
            expr("min(detected_on) AS first_ncr_date"),
            expr("max(detected_on) AS last_ncr_date"),
            expr("max(resolved_on) AS last_resolved_date"),
            expr("avg(datediff(resolved_on, detected_on)) AS avg_resolution_days"),
        )
    )
    return (
        sites.select("location_id")
        .join(site_stats, "location_id", "left")
        .fillna(0, ["active_ncr_count", "total_ncr_count"])
        .withColumn("current_status", expr(_STATUS_EXPR))
    )


def build_site_timeline(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Build a numbered timeline per site of inspections, issuances, detections and resolutions."""
    doc_entries = documents.selectExpr(
        "location_id",
        "source_document_id",
        "document_type",
        "stack(2, 'inspected', inspection_date, 'issued', issue_date) AS (entry_type, entry_date)",
    )
    event_entries = events.withColumn(
        "entry_date", to_utc_date("event_timestamp")
    ).selectExpr(
        "location_id",
        "source_document_id",
        f"'{schemas.REPORT}'",
        "event_type",
        "entry_date",
    )
    order = ["entry_date", "entry_type", "source_document_id"]
    return number_in_order(
        doc_entries.union(event_entries), "location_id", order
    ).selectExpr(
        "location_id",
        "position AS entry_number",
        *order,
        "document_type",
        "datediff(entry_date, previous) AS days_since_previous",
    )
