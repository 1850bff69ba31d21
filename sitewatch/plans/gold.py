"""Gold layer: publish the compliance table, alerts and quality report for clients and the team."""

import logging

from pyspark.sql import DataFrame

from sitewatch.operators import alerts, compliance, matching, quality
from sitewatch.operators.joins import touched_by
from sitewatch.operators.ranking import first_per_key
from sitewatch.operators.runs import find_latest_batch_id
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import materialize

logger = logging.getLogger(__name__)


def publish_compliance(warehouse: Warehouse) -> None:
    """Overwrite the compliance table using documents of all types."""
    site_compliance = compliance.site_compliance(
        warehouse.registry.read(), warehouse.sites.read(), warehouse.documents.read()
    )
    accepted_types = warehouse.accepted_types.read()
    warehouse.compliance.replace(
        compliance.fan_out_by_accepted_type(site_compliance, accepted_types)
    )


def publish_accepted_compliance(warehouse: Warehouse) -> None:
    """Overwrite the compliance table using accepted document types only.

    After adding an accepted type, only this job needs to be rerun.
    """
    _publish_accepted(
        warehouse,
        matching.with_site_match(warehouse.documents.read(), warehouse.sites.read()),
    )


def publish_provider_compliance(warehouse: Warehouse, facilities: DataFrame) -> None:
    """Overwrite the compliance table using the accepted documents of all providers."""
    documents = warehouse.provider_documents.read()
    sites = warehouse.sites.read()
    _publish_accepted(warehouse, matching.link_documents(documents, sites, facilities))


def _publish_accepted(warehouse: Warehouse, linked_documents: DataFrame) -> None:
    registry = warehouse.registry.read()
    accepted_types = warehouse.accepted_types.read()
    warehouse.compliance.replace(
        compliance.accepted_compliance(registry, linked_documents, accepted_types)
    )


def append_alerts(warehouse: Warehouse) -> None:
    """Append an alert for each report in bronze that has none. Existing alerts are unchanged."""
    warehouse.alerts.append(
        alerts.build_new_alerts(warehouse.bronze.read(), warehouse.alerts.read())
    )


def append_alerts_of(warehouse: Warehouse, new_bronze: DataFrame) -> None:
    """Append alerts for new bronze rows only. Call before merging them into the document table."""
    existing_alerts = warehouse.alerts.read()
    existing_documents = warehouse.documents.read()
    warehouse.alerts.append(
        alerts.build_new_alerts(new_bronze, existing_alerts, existing_documents)
    )


def merge_receipts(warehouse: Warehouse, receipts: DataFrame) -> None:
    """Mark alerts as sent or failed. Receipts are persisted, so arrival order does not matter."""
    warehouse.receipts.append(receipts)
    outcomes = alerts.summarize_deliveries(warehouse.receipts.read())
    warehouse.alerts.upsert(
        alerts.get_delivery_updates(warehouse.alerts.read(), outcomes)
    )


def update_alerts(warehouse: Warehouse, changed_outcomes: DataFrame) -> None:
    """Apply changed delivery outcomes to existing alerts, without inserting or deleting any.

    An outcome that arrives before its alert is buffered in ``early_outcomes`` for a later update.
    That table is written last, so no outcomes are lost on retry.
    """
    key = "source_document_id"
    existing_alerts = warehouse.alerts.read()
    pending_outcomes = warehouse.early_outcomes.read().unionByName(changed_outcomes)
    outcomes = materialize(first_per_key(pending_outcomes, key, "receipts DESC"))
    affected_alerts = touched_by(existing_alerts, outcomes, key)
    warehouse.alerts.upsert(alerts.get_delivery_updates(affected_alerts, outcomes))
    warehouse.early_outcomes.replace(outcomes.join(affected_alerts, key, "left_anti"))


def check_quality(warehouse: Warehouse) -> DataFrame:
    """Run the standard data quality checks and store the report. Log failures without raising."""
    checks = quality.build_standard_checks(
        find_latest_batch_id(warehouse.bronze.read(), warehouse.runs.read())
    )
    table_names = {check.table for check in checks}
    tables = {
        name: table.read()
        for name, table in warehouse.tables().items()
        if name in table_names
    }
    warehouse.quality.replace(quality.run_checks(tables, checks).hint("rebalance"))

    report = warehouse.quality.read()
    for table, column, check, severity, failures, _ in report.filter(
        "NOT passed"
    ).collect():
        level = logging.ERROR if severity == "error" else logging.WARNING
        logger.log(
            level, "%s fails on %s.%s: %d failure(s)", check, table, column, failures
        )
    return report
