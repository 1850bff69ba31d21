"""Raise one alert per non-compliance report when first seen; only delivery state changes later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from sitewatch import schemas
from sitewatch.functions.dates import date_literal, to_utc_date
from sitewatch.operators.joins import filter_by_keys
from sitewatch.operators.matching import with_site_match
from sitewatch.operators.ranking import first_per_key
from sitewatch.operators.versions import (
    ARRIVAL_ORDER,
    VERSION_ORDER_WITHIN_RUN,
    to_document_rows,
)

_DOCUMENT_KEY = "source_document_id"
_ALERT_COLUMNS = (_DOCUMENT_KEY, "location_id", "site_name", "country", "detected_at")


def build_new_alerts(
    bronze: DataFrame,
    existing_alerts: DataFrame | None = None,
    stored_docs: DataFrame | None = None,
) -> DataFrame:
    """Build a pending alert per document at the first run where its current version is a report.

    ``bronze`` is the full history or, if the ``stored_docs`` table is given, only the runs since it
    was written. Both modes match loading the runs one at a time. Documents in ``existing_alerts``
    are skipped.
    """
    versions = to_document_rows(bronze).withColumn("is_stored", lit(False))
    if stored_docs is not None:
        versions = versions.unionByName(stored_docs.withColumn("is_stored", lit(True)))
    is_report = f"document_type = '{schemas.REPORT}'"
    report_ids = versions.filter(is_report).select(_DOCUMENT_KEY).distinct()
    if existing_alerts is not None:
        alerted_ids = existing_alerts.selectExpr(_DOCUMENT_KEY, "true AS known")
        report_ids = (
            report_ids.join(alerted_ids, _DOCUMENT_KEY, "left")
            .filter("known IS NULL")
            .select(_DOCUMENT_KEY)
        )

    versions_per_run = first_per_key(
        filter_by_keys(versions, report_ids, _DOCUMENT_KEY),
        [_DOCUMENT_KEY, "ingestion_batch_id", "is_stored"],
        VERSION_ORDER_WITHIN_RUN,
    )
    running_window = f"(PARTITION BY {_DOCUMENT_KEY} ORDER BY {ARRIVAL_ORDER})"
    # Runs before the stored version's run are already processed and only reappear on retry. That
    # run itself may have gained rows, so use the higher-priority of its stored and new versions.
    priority_window = f"(PARTITION BY {_DOCUMENT_KEY} ORDER BY {ARRIVAL_ORDER}, {VERSION_ORDER_WITHIN_RUN})"
    flagged = versions_per_run.selectExpr(
        "*",
        f"ingestion_batch_id <=> lag(ingestion_batch_id) OVER {priority_window} AS is_beaten",
        f"last_updated_date <=> max(last_updated_date) OVER {running_window} AS is_current",
        f"any(is_stored) OVER {running_window} = any(is_stored) OVER (PARTITION BY {_DOCUMENT_KEY}) AS is_unjudged",
    )
    alert_candidates = flagged.filter(
        f"is_current AND is_unjudged AND NOT is_beaten AND {is_report}"
    )
    return (
        first_per_key(alert_candidates, _DOCUMENT_KEY, ARRIVAL_ORDER)
        .selectExpr(
            "*",
            "ingested_at AS detected_at",
            "'pending' AS notification_status",
            "timestamp(NULL) AS notified_at",
            "0L AS attempts",
        )
        .selectExpr(*schemas.STORED_ALERTS)
    )


def summarize_deliveries(receipts: DataFrame) -> DataFrame:
    """Return the count and latest of completed delivery attempts per document (batch or stream)."""
    completed = receipts.filter(
        f"status IN ('sent', 'failed') AND {_DOCUMENT_KEY} IS NOT NULL"
    )
    return (
        completed.select(_DOCUMENT_KEY, "receipt_id", "received_at", "status")
        .distinct()
        .groupBy(_DOCUMENT_KEY)
        .agg(
            expr("count(*) AS receipts"),
            expr("max(struct(received_at, receipt_id, status)) AS latest"),
        )
    )


def apply_delivery_outcomes(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each alert's delivery status. Alerts without an outcome are unchanged."""
    update_exprs = {
        "notification_status": "coalesce(latest.status, notification_status)",
        "notified_at": """CASE WHEN latest IS NULL THEN notified_at
                               WHEN latest.status = 'sent' THEN latest.received_at END""",
        "attempts": "coalesce(receipts, attempts)",
    }
    columns = {name: expr(sql) for name, sql in update_exprs.items()}
    return (
        alerts.join(outcomes, _DOCUMENT_KEY, "left")
        .withColumns(columns)
        .drop("receipts", "latest")
    )


def get_delivery_updates(alerts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return only the alerts whose attempt count changed, with their updated delivery status."""
    updated = apply_delivery_outcomes(
        alerts.withColumn("attempts_before", col("attempts")), outcomes
    )
    return updated.filter("NOT attempts <=> attempts_before").drop("attempts_before")


def find_undelivered_alerts(alerts: DataFrame, today: date | None) -> DataFrame:
    """Return pending and failed alerts with the number of days since detection."""
    days_waiting = datediff(expr(date_literal(today)), to_utc_date("detected_at"))
    return alerts.filter("notification_status <> 'sent'").select(
        *_ALERT_COLUMNS,
        "notification_status",
        "attempts",
        days_waiting.alias("days_waiting"),
    )


def find_revised_documents(alerts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return documents whose ``last_updated_date`` has changed since their alert was raised."""
    alerted = alerts.selectExpr(
        _DOCUMENT_KEY, "detected_at", "last_updated_date AS alerted_updated_date"
    )
    current = documents.select(
        _DOCUMENT_KEY, "last_updated_date", "document_type", "location_id", "issue_date"
    )
    return alerted.join(current, _DOCUMENT_KEY).filter(
        "NOT alerted_updated_date <=> last_updated_date"
    )


def find_low_confidence_alerts(alerts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return alerts that need manual review as their site is unmatched or only matched by name."""
    alert_details = alerts.select(*_ALERT_COLUMNS)
    return with_site_match(alert_details, sites).filter(
        "match_confidence IN ('fuzzy', 'unmatched')"
    )
