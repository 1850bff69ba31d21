"""Maintenance jobs: recovery from raw, retention and compaction."""

from datetime import date

from pyspark.sql import DataFrame

from sitewatch.functions.dates import subtract_months
from sitewatch.operators import history, validation
from sitewatch.operators.compliance import site_compliance
from sitewatch.operators.runs import get_latest_run_date
from sitewatch.plans.full_run import rebuild_silver
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel

RETENTION_MONTHS = 12


def replay(warehouse: Warehouse, audit_records: DataFrame | None = None) -> None:
    """Rebuild bronze, quarantine, silver and the compliance table from raw, overwriting them.

    Original run timestamps are preserved. Alerts are not rebuilt, since they record what was sent.
    The quarantine table is shared, so ``audit_records`` is required once the audit feed is loaded.
    """
    raw = warehouse.raw.read()
    runs = warehouse.runs.read()
    rejected = validation.get_rejected_rows(raw, runs)
    if audit_records is not None:
        warehouse.audit_bronze.replace(
            validation.get_valid_audit_records(audit_records)
        )
        rejected = rejected.unionByName(
            validation.get_rejected_audit_records(audit_records)
        )
    elif warehouse.audit_bronze.exists():
        raise ValueError(
            "Without the audit records, their quarantined rows would be lost"
        )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.bronze.replace(validation.valid_rows(raw, runs)),
        lambda: warehouse.rejected.replace(rejected),
    )
    rebuild_silver(warehouse)
    sites = warehouse.sites.read()
    documents = warehouse.documents.read()
    warehouse.compliance.replace(
        site_compliance(warehouse.registry.read(), sites, documents)
    )


def purge(
    warehouse: Warehouse, target: Warehouse, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Write retained raw and bronze rows to ``target``, and return raw with retention reasons.

    The target may be the same warehouse, in which case its tables get a new, smaller version. No
    files are deleted: the superseded folders can be dropped once the new ones have been verified.
    """
    if target.raw.archive is not None or target.bronze.archive is not None:
        raise ValueError("Attached rows cannot be purged in place; name another target")
    runs = warehouse.runs.read()
    cutoff = _cutoff(runs, retention_months)
    target.raw.replace(history.apply_retention(warehouse.raw.read(), runs, cutoff))
    retained_rows = target.raw.read()
    target.bronze.replace(validation.valid_rows(retained_rows, runs))
    return history.add_retention_reasons(retained_rows, runs, cutoff)


def compact(warehouse: Warehouse) -> list[str]:
    """Compact tables that have accumulated many small files, and return their names.

    Streaming jobs add files with every micro-batch. No other job may write during compaction.
    """
    return [name for name, table in warehouse.tables().items() if table.compact()]


def _cutoff(runs: DataFrame, retention_months: int) -> date | None:
    latest_run_date = get_latest_run_date(runs)
    return latest_run_date and subtract_months(latest_run_date, retention_months)
