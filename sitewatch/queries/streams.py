"""Queries that backfill each streaming job from the inputs in chunks, restarting between chunks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sitewatch import schemas
from sitewatch.operators.joins import lookup
from sitewatch.plans.full_run import publish_and_notify
from sitewatch.plans.gold import append_alerts
from sitewatch.plans.ingest import log_scheduled_runs
from sitewatch.queries.layers import Layers
from sitewatch.sources.inputs import Folder
from sitewatch.sources.workbooks import XLSX
from sitewatch.streaming import jobs
from sitewatch.streaming.backfill import (
    backfill_files,
    backfill_rows,
    split_by_batches,
    split_by_hash,
    split_by_runs,
)


def stream_export_ingest(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Watch a landing folder and load each incoming workbook into raw exactly once."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse()
    stream = partial(jobs.ingest_workbooks, specs=data.specs, formats=[XLSX])
    backfill_files(warehouse, stream, split_by_hash(data.export_files, "source_file"))
    return warehouse.raw.read()


def stream_validation(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Validate incoming raw rows, and count each batch's stored rows by outcome."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    backfill_rows(warehouse, jobs.validate_rows, split_by_hash(data.raw, "source_file"))
    valid = warehouse.bronze.read().selectExpr(
        "ingestion_batch_id", "'valid' AS outcome"
    )
    rejected = warehouse.rejected.read().select(
        "ingestion_batch_id", "rejection_reason"
    )
    counts = valid.union(rejected).groupBy("ingestion_batch_id", "outcome").count()
    return counts.withColumnRenamed("count", "row_count")


def stream_latest_documents(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Upsert the latest version of each document from rows that may arrive out of order."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    backfill_rows(
        warehouse, jobs.merge_documents, split_by_hash(data.raw, "source_file")
    )
    return warehouse.documents.read().select(*schemas.DOCUMENT)


def stream_monitor(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Stream exports through all layers and return the compliance table with alert timestamps."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(
        runs=data.runs, registry=data.registry, accepted_types=data.accepted_types
    )
    backfill_rows(warehouse, jobs.monitor_exports, split_by_runs(data.raw, data.runs))
    alerts = warehouse.alerts.read().select("source_document_id", "detected_at")
    return lookup(warehouse.compliance.read(), alerts, "source_document_id")


def stream_landing_to_outbox(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Stream workbooks from the landing folder through to the notification outbox.

    Return the compliance table with each document's alert time, last event and notification count.
    """
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(
        raw=data.raw, registry=data.registry, accepted_types=data.accepted_types
    )
    stream = partial(
        jobs.run_workbooks, specs=data.specs, audience=data.audience, schedule=data.runs
    )
    backfill_files(warehouse, stream, split_by_batches(data.export_files, data.runs))
    # The history may include runs newer than the last file.
    log_scheduled_runs(warehouse, data.runs)
    publish_and_notify(warehouse, data.audience)

    join_key = "source_document_id"
    last_event_expr = (
        "max_by(event_type, struct(event_timestamp, detected_in_batch_id))"
    )
    events = (
        warehouse.events.read()
        .groupBy(join_key)
        .agg(expr(f"{last_event_expr} AS last_event_type"))
    )
    notification_counts = (
        warehouse.outbox.read().groupBy(join_key).agg(expr("count(*) AS notifications"))
    )
    alerts = warehouse.alerts.read().select(join_key, "detected_at")
    alert_activity = alerts.join(
        events.join(notification_counts, join_key), join_key, "full"
    )
    return lookup(warehouse.compliance.read(), alert_activity, join_key).fillna(
        0, ["notifications"]
    )


def stream_ncr_alerts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Alert on each new non-compliance report as runs arrive, exactly once even across restarts."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    backfill_rows(warehouse, jobs.raise_alerts, split_by_runs(data.raw, data.runs))
    return warehouse.alerts.read().select(*schemas.ALERTS)


def stream_ncr_events(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Log new and withdrawn non-compliance reports as each export arrives."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs, registry=data.registry)
    backfill_rows(warehouse, jobs.log_events, split_by_runs(data.raw, data.runs))
    return warehouse.events.read()


def stream_geo_risk(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Maintain a rolling 30-day detection count per country, flagging counts of three or more."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs)
    backfill_rows(warehouse, jobs.watch_countries, split_by_runs(data.raw, data.runs))
    return warehouse.geo_risk.read()


def stream_alert_receipts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Update alert delivery status from a stream of receipts that may be late or duplicated."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    append_alerts(warehouse)
    backfill_rows(
        warehouse, jobs.track_receipts, split_by_hash(data.receipts, "receipt_id")
    )
    return warehouse.alerts.read().select(
        "source_document_id",
        "detected_at",
        "notification_status",
        "notified_at",
        "attempts",
    )
