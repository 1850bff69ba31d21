"""Validate each provider's rows and load them into its bronze table or the shared quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sitewatch.operators import validation, versions
from sitewatch.operators.joins import union_all
from sitewatch.operators.runs import (
    RUN_KEY,
    get_ordered_batch_ids,
    in_batches,
    with_run,
)
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel
from sitewatch.sources.tables import Table

# The batches a job processes. None means all batches.
BatchIds = Sequence[str] | None


def load_runs(
    warehouse: Warehouse, batch_ids: BatchIds = None, source: str | None = None
) -> None:
    """Route the given runs' raw rows to bronze or quarantine, then mark the runs as validated."""
    predicate = in_batches(batch_ids)
    if source is not None:
        predicate &= col("source") == source
    run_sizes = get_run_sizes(warehouse).filter(predicate)
    load_rows(warehouse, warehouse.raw.read().filter(predicate), batch_ids)
    warehouse.validated_runs.append(run_sizes)


def get_run_sizes(warehouse: Warehouse) -> DataFrame:
    """Return non-empty runs with their raw row counts. Each raw table part is counted only once."""
    parts = warehouse.raw.parts()
    counts_table = warehouse.raw_counts
    counted_parts = {part for (part,) in counts_table.read().select("part").collect()}
    if new_parts := [part for part in parts if part not in counted_parts]:
        part_dfs = (
            warehouse.raw.read_part(part).withColumn("part", lit(part))
            for part in new_parts
        )
        per_run = union_all(*part_dfs).groupBy("part", *RUN_KEY)
        counts_table.append(per_run.agg(expr("count(*) AS raw_rows")))
    current_counts = (
        counts_table.read().filter(col("part").isin(parts)).coalesce(1).distinct()
    )
    run_sizes = current_counts.groupBy(*RUN_KEY).agg(expr("sum(raw_rows) AS raw_rows"))
    return with_run(run_sizes, warehouse.runs.read())


def get_unprocessed_runs(warehouse: Warehouse, processed: Table) -> DataFrame:
    """Return ``get_run_sizes`` rows not in ``processed``: new runs and runs that gained rows."""
    return get_run_sizes(warehouse).join(
        processed.read(), list(processed.key), "left_anti"
    )


def get_pending_batch_ids(warehouse: Warehouse) -> list[str]:
    """Return ids of batches that ``load_runs`` has not completed or that have since gained rows."""
    return get_ordered_batch_ids(
        get_unprocessed_runs(warehouse, warehouse.validated_runs)
    )


def load_rows(warehouse: Warehouse, raw: DataFrame, batch_ids: BatchIds = None) -> None:
    """Append the given batches' valid rows to bronze and their invalid rows to quarantine."""
    run_in_parallel(
        warehouse.spark,
        lambda: append_valid(warehouse, raw, batch_ids),
        lambda: append_rejected(warehouse, raw, batch_ids),
    )


def append_valid(
    warehouse: Warehouse, raw: DataFrame, batch_ids: BatchIds = None
) -> None:
    """Append the valid rows to bronze. Partitions of other batches are pruned."""
    predicate = in_batches(batch_ids)
    warehouse.bronze.append(
        validation.valid_rows(raw.filter(predicate), warehouse.runs.read()), predicate
    )


def append_rejected(
    warehouse: Warehouse, raw: DataFrame, batch_ids: BatchIds = None
) -> None:
    """Append the invalid rows to quarantine."""
    predicate = in_batches(batch_ids)
    rejected = validation.get_rejected_rows(
        raw.filter(predicate), warehouse.runs.read()
    )
    warehouse.rejected.append(rejected, predicate)


def load_audit_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Load audit records into audit bronze or quarantine, independently of other providers."""
    is_audit_source = col("source") == validation.AUDIT_SOURCE
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.audit_bronze.append(
            validation.get_valid_audit_records(records)
        ),
        lambda: warehouse.rejected.append(
            validation.get_rejected_audit_records(records), is_audit_source
        ),
    )


def load_providers(
    warehouse: Warehouse, raw: DataFrame, audit_records: DataFrame
) -> None:
    """Load all providers in parallel. A failure in one does not block the others."""
    run_in_parallel(
        warehouse.spark,
        lambda: load_rows(warehouse, raw),
        lambda: load_audit_records(warehouse, audit_records),
    )


def advance_high_water_marks(
    warehouse: Warehouse, batch_ids: BatchIds = None
) -> DataFrame:
    """Persist the given runs' high-water marks for later runs and return their non-stale rows."""
    batch_rows = warehouse.bronze.read().filter(in_batches(batch_ids))
    warehouse.run_marks.append(versions.run_marks(batch_rows))
    return versions.filter_by_high_water_mark(batch_rows, warehouse.run_marks.read())
