"""Client impact queries: notifications, supply chain exposure and alternative suppliers."""

from pyspark.sql import DataFrame, SparkSession

from sitewatch import schemas
from sitewatch.models.supplier_ranking import RankingHistory, rank_alternatives
from sitewatch.operators import alternatives, notifications, suppliers
from sitewatch.operators.risk import score_sites
from sitewatch.plans import monitoring
from sitewatch.queries.layers import Layers
from sitewatch.session import materialize
from sitewatch.sources.inputs import Folder
from sitewatch.streaming.backfill import split_by_hash


def notification_outbox(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Queue a notification per event, recipient and channel: the team first, then the clients."""
    layers = Layers(spark, data_dir)
    warehouse = layers.warehouse(events=materialize(layers.events))
    monitoring.queue_notifications(warehouse, layers.audience)
    return warehouse.outbox.read().select(*schemas.OUTBOX)


def outbox_delivery_status(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Merge gateway receipts into the outbox in batches, and return it with delivery statuses."""
    layers = Layers(spark, data_dir)
    warehouse = layers.warehouse(events=materialize(layers.events))
    monitoring.queue_notifications(warehouse, layers.audience)
    for receipt_batch in split_by_hash(
        layers.notification_receipts, "receipt_id", count=2
    ):
        monitoring.merge_notification_receipts(warehouse, receipt_batch)
    return warehouse.outbox.read()


def ncr_resolution_followup(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Queue team and client notifications for reports resolved by a certificate or a withdrawal."""
    layers = Layers(spark, data_dir)
    layers.validate_once()
    events, documents = layers.computed(layers.events, layers.documents)
    warehouse = layers.warehouse(
        events=events, documents=documents, bronze=layers.bronze, sites=layers.site_ids
    )
    monitoring.process_resolutions(warehouse, layers.audience)
    return warehouse.resolution_outbox.read()


def risk_alert_outbox(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Queue indirect supply chain alerts for clients, and country risk alerts for the team only."""
    layers = Layers(spark, data_dir)
    warehouse = layers.warehouse(events=materialize(layers.events))
    monitoring.update_geo_risk(warehouse)
    monitoring.queue_risk_alerts(
        warehouse, layers.audience._replace(supply_links=layers.supply_links)
    )
    return warehouse.risk_outbox.read()


def notification_release(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Flag the queued notifications that can be sent. The team must be notified before clients."""
    layers = Layers(spark, data_dir)
    events = materialize(layers.events)
    outbox = notifications.build_event_notifications(
        events, layers.client_sites, layers.client_accounts
    )
    return notifications.with_release_flag(outbox, layers.receipts).drop(
        "status", "sent_at", "attempts"
    )


def team_alert_digest(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return the site, report and list of affected clients for each detection."""
    layers = Layers(spark, data_dir)
    episodes, sites = layers.computed(layers.episodes, layers.site_names)
    return notifications.build_team_digest(episodes, sites, layers.client_sites)


def supply_chain_alerts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return indirect alerts for clients whose supplier buys from a reported site."""
    layers = Layers(spark, data_dir)
    episodes = materialize(layers.episodes)
    return notifications.build_indirect_alerts(
        episodes, layers.supply_links, layers.client_sites
    )


def supply_chain_exposure(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return sites downstream of active non-compliance at any depth, with the nearest cause."""
    layers = Layers(spark, data_dir)
    return suppliers.find_exposed_sites(layers.episodes, layers.supply_links)


def grace_eligibility(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each supplier's eligibility for recommendation under its client's grace period."""
    layers = Layers(spark, data_dir)
    known_eligibility = layers.standing(layers.status).filter(
        "eligibility <> 'unknown'"
    )
    return known_eligibility.select(
        "client_id", "location_id", "grace_months", "eligible_from", "eligibility"
    )


def client_dashboard(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Summarize supplier status and active reports for each client."""
    layers = Layers(spark, data_dir)
    return suppliers.build_client_summary(
        layers.standing(layers.status), layers.client_accounts
    )


def supplier_alternatives(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Recommend five nearby compliant suppliers of similar scope per client and blocked site."""
    _, *recommendation_inputs = Layers(spark, data_dir).market
    return alternatives.select_top_alternatives(*recommendation_inputs).select(
        *alternatives.RECOMMENDATION_COLUMNS
    )


def alternative_comparison(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compare recommended and blocked suppliers by scope, location and compliance score."""
    layers = Layers(spark, data_dir)
    status, eligibility, profiles, candidates = layers.market
    ranked = alternatives.select_top_alternatives(eligibility, profiles, candidates)
    return alternatives.compare_with_blocked_sites(
        ranked, profiles, score_sites(status, layers.today)
    )


def supplier_ranking_model(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank recommendations with a model trained on past offers to predict client acceptance."""
    layers = Layers(spark, data_dir)
    owners = materialize(layers.sites.select("location_id", "organisation_id"))
    _, *recommendation_inputs = layers.market
    history = RankingHistory(
        layers.offers, layers.episodes, owners, layers.client_sites
    )
    return rank_alternatives(layers.warehouse(), history, *recommendation_inputs)
