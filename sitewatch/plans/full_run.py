"""The end-to-end pipeline, from export files to published tables.

Stages share state only through stored tables, and each is safe to rerun. A failing stage stops the
run and leaves the published tables unchanged; call ``resume`` to complete the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitewatch.operators.matching import match_facilities
from sitewatch.operators.runs import collect_batch_ids, in_batches
from sitewatch.plans import bronze, gold, ingest, monitoring, silver
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize
from sitewatch.sources.specs import SourceSpec
from sitewatch.sources.workbooks import ALL_FORMATS


def run_export(
    warehouse: Warehouse,
    source: str,
    path: str,
    specs: Sequence[SourceSpec],
    accepted_types: DataFrame,
    **run_options,
) -> str:
    """Process one source's export on top of all earlier runs and return its batch id.

    ``run_options`` are forwarded to ``ingest_export``.
    """
    batch_id = ingest.ingest_export(warehouse, source, path, specs, **run_options)
    warehouse.accepted_types.replace(accepted_types)
    resume(warehouse)
    return batch_id


def run_files(
    warehouse: Warehouse,
    files: DataFrame,
    specs: Sequence[SourceSpec],
    accepted_types: DataFrame,
    formats: Sequence[str] = ALL_FORMATS,
) -> None:
    """Process a landing folder's files in one pass. Their runs must already be in the run log."""
    ingest.ingest_files(warehouse, files, specs, formats)
    warehouse.accepted_types.replace(accepted_types)
    resume(warehouse)


def resume(warehouse: Warehouse, batch_ids: Sequence[str] | None = None) -> None:
    """Process the given batches (default: all pending) from raw through all downstream stages."""
    bronze.load_runs(
        warehouse,
        bronze.get_pending_batch_ids(warehouse) if batch_ids is None else batch_ids,
    )
    publish(warehouse)


def publish(warehouse: Warehouse) -> None:
    """Run the stages shared by all sources: silver, matching, gold, then data quality checks."""
    rebuild_silver(warehouse)
    run_in_parallel(
        warehouse.spark,
        lambda: gold.publish_compliance(warehouse),
        lambda: gold.append_alerts(warehouse),
    )
    gold.check_quality(warehouse)


def resume_incrementally(warehouse: Warehouse) -> list[str]:
    """Process only unmerged runs and return their batch ids. The tables match ``resume``."""
    bronze.load_runs(warehouse, bronze.get_pending_batch_ids(warehouse))
    validated = warehouse.validated_runs.read()
    batch_ids = collect_batch_ids(validated.subtract(warehouse.merged_runs.read()))
    merge_runs(warehouse, batch_ids)
    warehouse.merged_runs.append(validated)
    return batch_ids


def publish_and_notify(warehouse: Warehouse, audience: monitoring.Audience) -> None:
    """Process any pending runs in the run log, from raw through to the notification outboxes."""
    unmerged = bronze.get_unprocessed_runs(warehouse, warehouse.merged_runs)
    if not (warehouse.compliance.exists() and unmerged.isEmpty()):
        resume_incrementally(warehouse)
    monitoring.monitor_new_runs(warehouse, audience, warehouse.bronze.read())


def merge_runs(warehouse: Warehouse, batch_ids: Sequence[str]) -> None:
    """Run the ``publish`` stages incrementally, merging the latest bronze batches into silver."""
    new_bronze = warehouse.bronze.read().filter(in_batches(batch_ids))
    run_in_parallel(
        warehouse.spark,
        lambda: silver.merge_and_match_sites(warehouse, new_bronze),
        lambda: alert_and_merge_documents(warehouse, new_bronze),
    )
    gold.publish_compliance(warehouse)
    gold.check_quality(warehouse)


def alert_and_merge_documents(warehouse: Warehouse, new_bronze: DataFrame) -> None:
    """Append alerts for new bronze rows, and only then upsert the rows into the document table."""
    _, changes = run_in_parallel(
        warehouse.spark,
        lambda: gold.append_alerts_of(warehouse, new_bronze),
        lambda: materialize(silver.get_document_upserts(warehouse, new_bronze)),
    )
    warehouse.documents.upsert(changes)


def rebuild_silver(warehouse: Warehouse) -> None:
    """Rebuild the document table and the matched site table from bronze."""
    run_in_parallel(
        warehouse.spark,
        lambda: silver.rebuild_matched_sites(warehouse),
        lambda: silver.rebuild_documents(warehouse),
    )


def publish_all_providers(warehouse: Warehouse) -> None:
    """Run silver, matching and gold for all providers. Call after every provider is loaded."""
    audits = warehouse.audit_bronze.read()
    registry = warehouse.registry.read()
    facilities, *_ = run_in_parallel(
        warehouse.spark,
        lambda: materialize(match_facilities(audits, registry, warehouse.match_rules)),
        lambda: silver.rebuild_matched_sites(warehouse),
        lambda: silver.rebuild_provider_documents(warehouse),
    )
    gold.publish_provider_compliance(warehouse, facilities)
