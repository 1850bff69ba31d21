"""Queries for non-compliance report (NCR) alerts, events, status and risk."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.models.site_risk import forecast_risk
from sitewatch.operators import alerts, lifecycle, risk
from sitewatch.plans import gold, monitoring
from sitewatch.queries.layers import Layers
from sitewatch.session import materialize
from sitewatch.sources.inputs import Folder

_ISSUED_DOCUMENT_COLUMNS = (
    "source_document_id",
    "document_type",
    "location_id",
    "issue_date",
)


def gold_ncr_alerts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Append exactly one pending alert per NCR, when it is first detected."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    gold.append_alerts(warehouse)
    return warehouse.alerts.read().select(*schemas.ALERTS)


def alert_status_update(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Merge the delivery receipts into the stored alerts, marking each sent or failed."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(bronze=data.bronze)
    gold.append_alerts(warehouse)
    gold.merge_receipts(warehouse, data.receipts)
    return warehouse.alerts.read().select(*schemas.ALERTS)


def alert_dispatch_backlog(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return undelivered alerts with their attempt count and age in days."""
    data = Layers(spark, data_dir)
    updated_alerts = alerts.apply_delivery_outcomes(
        data.alerts, alerts.summarize_deliveries(data.receipts)
    )
    return alerts.find_undelivered_alerts(updated_alerts, data.today)


def alerts_needing_review(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return alerts whose site is unmatched or matched only by name."""
    data = Layers(spark, data_dir)
    sites, ncr_alerts = data.matches_and(data.alerts)
    return alerts.find_low_confidence_alerts(ncr_alerts, sites)


def ncr_update_detect(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find NCRs that were revised after their alert was raised."""
    data = Layers(spark, data_dir)
    return alerts.find_revised_documents(data.alerts, data.documents)


def ncr_event_log(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Log NCR detection, resolution (removal from a full snapshot) and reissue events."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(runs=data.runs, registry=data.registry)
    monitoring.log_events(warehouse, data.raw)
    return warehouse.events.read()


def ncr_resolved_by_certificate(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Join each NCR to the next certificate issued to its site, which resolves the NCR."""
    documents = Layers(spark, data_dir).documents.select(*_ISSUED_DOCUMENT_COLUMNS)
    return lifecycle.find_next_certificates(materialize(documents))


def ncr_episodes(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each non-compliance episode with its resolution: withdrawal or a new certificate."""
    data = Layers(spark, data_dir)
    first_observations = lifecycle.get_first_observations(data.bronze)
    layers = data.computed(
        data.episodes,
        data.documents.select(*_ISSUED_DOCUMENT_COLUMNS),
        first_observations,
    )
    return lifecycle.close_episodes(*layers)


def ncr_current_status(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rebuild each site's current status and NCR statistics from the event log."""
    data = Layers(spark, data_dir)
    warehouse = data.warehouse(
        sites=data.site_ids, events=data.events, registry=data.registry
    )
    monitoring.rebuild_status(warehouse)
    return warehouse.status.read()


def compliance_score(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute each site's score and severity from NCR count, resolution time and recency."""
    data = Layers(spark, data_dir)
    return risk.score_sites(data.status, data.today)


def compliance_timeline(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Build a timeline of each supplier's inspections, documents, detections and resolutions."""
    data = Layers(spark, data_dir)
    return lifecycle.build_site_timeline(data.documents, data.events)


def geo_risk(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count detections per country and day, flagging three or more in a rolling 30-day window."""
    return risk.flag_countries(
        risk.count_daily_detections(Layers(spark, data_dir).episodes)
    )


def ncr_risk_features(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return point-in-time features and six-month labels for predicting non-compliance."""
    return Layers(spark, data_dir).risk_features


def ncr_risk_model(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Predict each supplier's NCR probability for the next six months and the previous six."""
    data = Layers(spark, data_dir)
    return forecast_risk(data.warehouse(), materialize(data.risk_features))
