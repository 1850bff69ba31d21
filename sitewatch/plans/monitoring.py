"""Maintain the event log of non-compliance reports and its downstream tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from sitewatch.operators import lifecycle, notifications, risk
from sitewatch.operators.joins import MAX_BROADCAST_BYTES, touched_by
from sitewatch.operators.matching import with_registry_id
from sitewatch.operators.runs import (
    get_ordered_batch_ids,
    get_same_day_batches,
    in_batches,
)
from sitewatch.operators.validation import valid_rows
from sitewatch.plans.bronze import BatchIds, get_unprocessed_runs
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize, scanned_bytes

_EVENT_KEY = ["source_document_id", "detected_in_batch_id"]


class Audience(NamedTuple):
    """Client-supplier relationships and notification preferences.

    Risk alerts are queued only if ``supply_links`` is set.
    """

    client_sites: DataFrame
    accounts: DataFrame
    supply_links: DataFrame | None = None


def monitor_new_runs(
    warehouse: Warehouse, audience: Audience, bronze: DataFrame | None = None
) -> list[str]:
    """Run all monitoring steps for runs that are new or have new rows, and return their batch ids.

    Later runs are reprocessed too, since they may resolve a late-arriving report. Runs with no rows
    yet are deferred. Silver should be up to date. Pass the ``bronze`` rows of all logged runs to
    avoid revalidating raw.
    """
    runs = materialize(get_unprocessed_runs(warehouse, warehouse.followed_runs))
    batch_ids = get_ordered_batch_ids(runs)
    if not batch_ids:
        return []
    logged_ids = get_ordered_batch_ids(warehouse.runs.read())
    ids_to_process = logged_ids[logged_ids.index(batch_ids[0]) :]
    new_bronze = None if bronze is None else bronze.filter(in_batches(ids_to_process))
    log_events(
        warehouse, warehouse.raw.read().filter(in_batches(ids_to_process)), new_bronze
    )

    def process_risk_alerts() -> None:
        update_geo_risk(warehouse, ids_to_process)
        if audience.supply_links is not None:
            queue_risk_alerts(warehouse, audience, ids_to_process)

    run_in_parallel(
        warehouse.spark,
        lambda: rebuild_status(warehouse),
        lambda: queue_notifications(warehouse, audience, ids_to_process),
        lambda: process_resolutions(warehouse, audience),
        process_risk_alerts,
    )
    warehouse.followed_runs.append(runs)
    return batch_ids


def log_events(
    warehouse: Warehouse, new_raw: DataFrame, new_bronze: DataFrame | None = None
) -> None:
    """Append events from ``new_raw``, which must hold complete runs after those already processed.

    Earlier raw rows are not read: the ``tracked`` table stores each document's state. It is updated
    only after the event log, so a retry derives the same events and appends no duplicates.
    ``new_bronze`` is the valid subset of ``new_raw``, for callers that have already stored it.
    """
    tracked = warehouse.tracked.read()
    runs = warehouse.runs.read()
    if new_bronze is None:
        new_bronze = valid_rows(new_raw, runs)
    segments, update_dates = run_in_parallel(
        warehouse.spark,
        lambda: materialize(lifecycle.extend_segments(tracked, new_raw, runs)),
        lambda: materialize(lifecycle.get_latest_update_dates(new_bronze)),
    )
    events = lifecycle.episodes_to_events(lifecycle.segments_to_episodes(segments))
    logged_events = warehouse.events.read()
    registry = warehouse.registry.read()
    warehouse.events.append(lifecycle.to_log_entries(events, logged_events, registry))
    warehouse.tracked.upsert(
        lifecycle.get_tracked_state_changes(tracked, update_dates, segments)
    )


def rebuild_status(warehouse: Warehouse) -> None:
    """Rebuild every site's status and compliance record from the event log."""
    episodes = lifecycle.event_log_to_episodes(warehouse.events.read())
    status = lifecycle.site_status(warehouse.sites.read(), episodes)
    warehouse.status.replace(with_registry_id(status, warehouse.registry.read()))


def update_geo_risk(warehouse: Warehouse, batch_ids: BatchIds = None) -> None:
    """Recount detections per country for the given runs' dates, and alert once per flagged day.

    The event log is append-only, so the larger of the stored and recomputed counts is correct.
    """
    if batch_ids is not None:
        batch_ids = get_same_day_batches(warehouse.runs.read(), batch_ids)
    events = warehouse.events.read().filter(
        in_batches(batch_ids, "detected_in_batch_id")
    )
    detections = events.filter(f"event_type = '{lifecycle.DETECTED}'")
    new_counts = risk.count_daily_detections(
        detections.withColumnRenamed("event_timestamp", "detected_at")
    )
    daily_counts = (
        new_counts.unionByName(warehouse.geo_risk.read().select(*new_counts.columns))
        .groupBy("country", "detection_date")
        .agg(F.max("detections").alias("detections"))
    )
    warehouse.geo_risk.replace(risk.flag_countries(daily_counts))
    warehouse.geo_alerts.append(warehouse.geo_risk.read().filter("is_flagged"))


def queue_notifications(
    warehouse: Warehouse, audience: Audience, batch_ids: BatchIds = None
) -> None:
    """Queue notifications for the given runs' events, skipping any already in the outbox."""
    batch_filter = in_batches(batch_ids, "detected_in_batch_id")
    events = warehouse.events.read().filter(batch_filter)
    event_notifications = notifications.build_event_notifications(
        events, audience.client_sites, audience.accounts
    )
    warehouse.outbox.append(event_notifications, batch_filter)
    if warehouse.notification_receipts.exists():
        _apply_receipts(warehouse, events)


def merge_notification_receipts(warehouse: Warehouse, receipts: DataFrame) -> None:
    """Mark notifications sent or failed. Receipts are stored, so arrival order does not matter."""
    warehouse.notification_receipts.append(receipts)
    _apply_receipts(warehouse, receipts)


def _apply_receipts(warehouse: Warehouse, affected_events: DataFrame) -> None:
    """Upsert delivery status changes from the stored receipts into the outbox.

    Only notifications for ``affected_events`` can change, so both tables are prefiltered to those
    events when they are small enough to broadcast, which avoids a shuffle.
    """
    outbox, receipts = warehouse.outbox.read(), warehouse.notification_receipts.read()
    if scanned_bytes(affected_events) <= MAX_BROADCAST_BYTES:
        outbox, receipts = (
            touched_by(df, affected_events, _EVENT_KEY) for df in (outbox, receipts)
        )
    warehouse.outbox.upsert(notifications.get_delivery_status_updates(outbox, receipts))


def process_resolutions(warehouse: Warehouse, audience: Audience) -> None:
    """Close episodes resolved by a withdrawal or a new certificate, and notify once per resolution.

    ``effective_status`` is the status table that also treats a new certificate as a resolution.
    """
    episodes = lifecycle.event_log_to_episodes(warehouse.events.read())
    first_observations = lifecycle.get_first_observations(warehouse.bronze.read())
    closed_episodes = materialize(
        lifecycle.close_episodes(
            episodes, warehouse.documents.read(), first_observations
        )
    )

    def queue_resolution_notifications() -> None:
        notified_keys = (
            warehouse.resolution_outbox.read().select(*_EVENT_KEY).distinct()
        )
        new_resolutions = lifecycle.get_resolutions_with_status(closed_episodes).join(
            notified_keys, _EVENT_KEY, "left_anti"
        )
        client_tables = audience.client_sites, audience.accounts
        resolution_notifications = notifications.build_resolution_notifications(
            materialize(new_resolutions), *client_tables
        )
        warehouse.resolution_outbox.append(resolution_notifications)

    status = lifecycle.site_status(warehouse.sites.read(), closed_episodes)
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.effective_status.replace(status),
        queue_resolution_notifications,
    )


def queue_risk_alerts(
    warehouse: Warehouse, audience: Audience, batch_ids: BatchIds = None
) -> None:
    """Queue the given runs' indirect alerts, and alerts for days flagged by ``update_geo_risk``."""
    events = warehouse.events.read().filter(
        in_batches(batch_ids, "detected_in_batch_id")
    )
    risk_notifications = notifications.build_risk_notifications(
        events.filter(f"event_type = '{lifecycle.DETECTED}'"),
        warehouse.geo_alerts.read(),
        audience.supply_links,
        audience.client_sites,
        audience.accounts,
    )
    batch_filter = in_batches(batch_ids, "detected_in_batch_id") | isnull(
        "detected_in_batch_id"
    )
    warehouse.risk_outbox.append(risk_notifications, batch_filter)
