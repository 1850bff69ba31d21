"""Ingest export files into the append-only raw table."""

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from sitewatch.operators.runs import (
    collect_batch_ids,
    get_ordered_batch_ids,
    in_batches,
)
from sitewatch.plans.warehouse import Warehouse
from sitewatch.schemas import ROW_KEY
from sitewatch.session import run_in_parallel, materialize
from sitewatch.sources import exports
from sitewatch.sources.inputs import read_accepted_types
from sitewatch.sources.landing import read_files
from sitewatch.sources.specs import SourceSpec
from sitewatch.sources.workbooks import ALL_FORMATS

logger = logging.getLogger(__name__)

# File counts keyed by (batch id, source, status).
FileStatusCounts = Counter[tuple[str, str | None, str]]


def ingest_export(
    warehouse: Warehouse,
    source: str,
    path: str,
    specs: Sequence[SourceSpec],
    batch_id: str | None = None,
    run_ts: datetime | None = None,
    is_full_snapshot: bool = False,
) -> str:
    """Ingest a file or folder as a single run of one source, and return its batch id.

    Raises if the path is missing, the source is unknown or no file can be loaded. A full snapshot
    with any failed file is logged as partial, so the missing reports are not treated as withdrawn.

    Pass the same batch id to retry a run. Once a run is logged and has rows, downstream jobs may
    have consumed it, so a retry that would modify it is rejected: load fixed files as a new run.
    """
    if source not in {spec.source for spec in specs}:
        raise ValueError(f"No spec for the source {source!r}")
    batch_id, run_ts = _resolve_run_metadata(batch_id, run_ts)
    files = read_files(warehouse.spark, path, source, batch_id)
    logged_run = (
        warehouse.runs.read().filter(in_batches([batch_id])).drop("run_ts").first()
    )
    if logged_run and logged_run.source != source:
        raise ValueError(
            f"The batch {batch_id} belongs to the source {logged_run.source!r}"
        )

    decoded_files, file_counts = _decode_files(files, specs)
    statuses = {status for *_, status in file_counts}
    log_as_full = is_full_snapshot and statuses == {"loaded"}
    if logged_run:
        _assert_runs_unchanged(
            warehouse,
            decoded_files,
            [batch_id],
            log_as_full and not logged_run.is_full_snapshot,
        )
        if logged_run.is_full_snapshot and statuses != {"loaded"}:
            raise ValueError(
                f"{batch_id} is logged as a full snapshot, so every file must load"
            )
    _store_files(warehouse, decoded_files, file_counts)
    if "loaded" not in statuses:
        raise ValueError(f"No file at {path} could be loaded: {sorted(statuses)}")
    _log_run(warehouse, batch_id, source, run_ts, log_as_full)
    return batch_id


def ingest_folder(
    warehouse: Warehouse,
    path: str,
    specs: Sequence[SourceSpec],
    batch_id: str | None = None,
    run_ts: datetime | None = None,
) -> list[str]:
    """Ingest a folder of mixed exports as one partial run per source, and return the batch ids."""
    batch_prefix, run_ts = _resolve_run_metadata(batch_id, run_ts)
    files = exports.assign_sources(
        read_files(warehouse.spark, path, None, batch_prefix), specs
    )
    batched_files = files.withColumn(
        "ingestion_batch_id", concat_ws("_", lit(batch_prefix), "source")
    )
    decoded_files, file_counts = _decode_files(
        batched_files, specs, search_header=False
    )
    source_by_batch = {
        source_batch_id: source
        for source_batch_id, source, status in file_counts
        if status == "loaded"
    }
    if logged_ids := collect_batch_ids(
        warehouse.runs.read().filter(in_batches(list(source_by_batch)))
    ):
        _assert_runs_unchanged(warehouse, decoded_files, logged_ids)
    _store_files(warehouse, decoded_files, file_counts)
    for source_batch_id, source in source_by_batch.items():
        _log_run(warehouse, source_batch_id, source, run_ts, is_full_snapshot=False)
    return sorted(source_by_batch)


def ingest_by_pattern(
    warehouse: Warehouse,
    files: DataFrame,
    specs: Sequence[SourceSpec],
    formats: Sequence[str] = ALL_FORMATS,
) -> FileStatusCounts:
    """Match each file to a spec by file name pattern, and ingest it using the spec's header row."""
    files_with_source = exports.assign_sources(files, specs)
    return ingest_files(
        warehouse, files_with_source, specs, formats, search_header=False
    )


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    specs: Sequence[SourceSpec],
    formats: Sequence[str] = ALL_FORMATS,
    search_header: bool = True,
) -> FileStatusCounts:
    """Decode the files once, and append their rows to raw with one write per source.

    A failed file does not fail the job. Its error is recorded in ``load_reports``, and missing or
    unexpected columns are recorded in ``header_drift``. Rows already in raw are skipped.
    """
    decoded_files, file_counts = _decode_files(files, specs, formats, search_header)
    _store_files(warehouse, decoded_files, file_counts)
    return file_counts


def log_scheduled_runs(
    warehouse: Warehouse,
    schedule: DataFrame,
    file_counts: FileStatusCounts | None = None,
) -> None:
    """Log the ingested runs in ``schedule``, up to the last one that appears in ``file_counts``.

    Without ``file_counts``, every scheduled run in raw is logged. A run with a failed file from its
    own source is logged as partial, so the reports in that file are not treated as withdrawn.
    """
    scheduled_ids = get_ordered_batch_ids(schedule)
    received_ids = {batch_id for batch_id, *_ in file_counts or ()}
    while (
        file_counts is not None
        and scheduled_ids
        and scheduled_ids[-1] not in received_ids
    ):
        scheduled_ids.pop()
    unlogged_ids = set(scheduled_ids) - set(
        get_ordered_batch_ids(warehouse.runs.read())
    )
    existing_rows = warehouse.raw.read().filter(
        in_batches(sorted(unlogged_ids - received_ids))
    )
    ids_to_log = sorted(
        unlogged_ids & received_ids | set(collect_batch_ids(existing_rows))
    )

    log_as_full = col("is_full_snapshot")
    for batch_id, source, status in file_counts or ():
        if status != "loaded":
            log_as_full &= ~(in_batches([batch_id]) & col("source").eqNullSafe(source))
    if ids_to_log:
        runs = schedule.filter(in_batches(ids_to_log)).withColumn(
            "is_full_snapshot", log_as_full
        )
        warehouse.runs.append(runs)


def log_unscheduled_runs(warehouse: Warehouse, file_counts: FileStatusCounts) -> None:
    """Log each loaded batch that is not yet logged as a partial run with the current timestamp."""
    for batch_id, source in sorted(
        key[:2] for key in file_counts if key[2] == "loaded"
    ):
        _log_run(warehouse, batch_id, source, datetime.now(UTC), is_full_snapshot=False)


def load_accepted_types(warehouse: Warehouse, path: str) -> None:
    """Overwrite the accepted document types with those in a CSV file."""
    warehouse.accepted_types.replace(read_accepted_types(warehouse.spark, path))


def _decode_files(
    files: DataFrame,
    specs: Sequence[SourceSpec],
    formats: Sequence[str] = ALL_FORMATS,
    search_header: bool = True,
) -> tuple[DataFrame, FileStatusCounts]:
    decoded_files = materialize(
        exports.decode_exports(files, specs, formats, search_header)
    )
    status_counts = (
        decoded_files.filter("part = 0")
        .groupBy("ingestion_batch_id", "source", "status")
        .count()
    )
    return decoded_files, Counter(
        {tuple(key): count for *key, count in status_counts.collect()}
    )


def _assert_runs_unchanged(
    warehouse: Warehouse,
    decoded_files: DataFrame,
    logged_ids: Sequence[str],
    becomes_full_snapshot: bool = False,
) -> None:
    """Raise if the files would modify a run in ``logged_ids`` that already has rows in raw."""
    existing_rows = warehouse.raw.read().filter(in_batches(logged_ids))
    committed_ids = collect_batch_ids(existing_rows)
    incoming_rows = exports.extract_raw_rows(
        decoded_files.filter(in_batches(committed_ids))
    )
    if committed_ids and (
        becomes_full_snapshot
        or not incoming_rows.join(existing_rows, list(ROW_KEY), "left_anti").isEmpty()
    ):
        raise ValueError(
            f"These files would change what was logged as {', '.join(committed_ids)}."
            " Load them under a new batch id."
        )


def _store_files(
    warehouse: Warehouse, decoded_files: DataFrame, file_counts: FileStatusCounts
) -> None:
    batch_ids_by_source = defaultdict(list)
    for batch_id, source, status in file_counts:
        if status == "loaded":
            batch_ids_by_source[source].append(batch_id)
    batch_filter = in_batches(sorted({batch_id for batch_id, *_ in file_counts}))

    def append_rows(source: str) -> None:
        rows = exports.extract_raw_rows(decoded_files.filter(col("source") == source))
        warehouse.raw.append(rows, in_batches(batch_ids_by_source[source]))

    run_in_parallel(
        warehouse.spark,
        *(partial(append_rows, source) for source in batch_ids_by_source),
        lambda: _report_file_statuses(
            warehouse, decoded_files, file_counts, batch_filter
        ),
        lambda: _report_schema_drift(warehouse, decoded_files, batch_filter),
    )


def _report_file_statuses(
    warehouse: Warehouse,
    decoded_files: DataFrame,
    file_counts: FileStatusCounts,
    batch_filter: Column,
) -> None:
    table = warehouse.load_reports
    table.append(
        exports.build_load_report(decoded_files).hint("rebalance"), batch_filter
    )
    for (_, source, status), count in file_counts.items():
        if status != "loaded":
            logger.warning(
                "%d file(s) of %s not loaded, %s: %s", count, source, status, table.path
            )


def _report_schema_drift(
    warehouse: Warehouse, decoded_files: DataFrame, batch_filter: Column
) -> None:
    table = warehouse.header_drift
    drift = exports.header_drift(decoded_files)
    table.append(drift.hint("rebalance"), batch_filter)
    if unexpected_count := drift.filter("kind = 'unexpected'").count():
        logger.warning(
            "%d unexpected column(s) dropped: %s", unexpected_count, table.path
        )


def _resolve_run_metadata(
    batch_id: str | None, run_ts: datetime | None
) -> tuple[str, datetime]:
    run_ts = (run_ts or datetime.now(UTC)).astimezone(UTC)
    return batch_id or f"run_{run_ts:%Y%m%d_%H%M%S}", run_ts


def _log_run(
    warehouse: Warehouse,
    batch_id: str,
    source: str,
    run_ts: datetime,
    is_full_snapshot: bool,
) -> None:
    """Log a run. Call only after its rows are in raw, so no job reads a partially written run."""
    warehouse.runs.append_row(
        ingestion_batch_id=batch_id,
        source=source,
        run_ts=run_ts,
        is_full_snapshot=is_full_snapshot,
    )
