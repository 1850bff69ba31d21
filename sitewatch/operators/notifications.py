"""Build event notifications for the internal team, a site's clients and downstream clients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
)

from sitewatch import schemas
from sitewatch.functions.dates import to_utc_date
from sitewatch.functions.text import stable_id
from sitewatch.operators.joins import all_present, fan_out, lookup, union_all
from sitewatch.session import materialize

TEAM_CHANNELS = ["email", "dashboard"]
CLIENT_CHANNELS = ["email", "push", "dashboard"]

_EVENT_KEY = ("source_document_id", "detected_in_batch_id")
_TEAM_RECIPIENT_EXPRS = (
    "'internal' AS recipient_type",
    "'team' AS recipient_id",
    "1 AS stage",
)
_CLIENT_RECIPIENT_EXPRS = (
    "'client' AS recipient_type",
    "string(client_id) AS recipient_id",
    "2 AS stage",
)
_PENDING_NOTIFICATION_EXPRS = (
    "concat_ws(':', id, recipient_id, channel) AS notification_id",
    "'pending' AS status",
    "timestamp(NULL) AS sent_at",
)


def get_client_site_pairs(client_sites: DataFrame) -> DataFrame:
    """Return the distinct pairs of client and supplier site."""
    return client_sites.select("client_id", "location_id").dropna().distinct()


def get_client_channels(accounts: DataFrame) -> DataFrame:
    """Return one row per client and enabled ``channel``, defaulting to all channels."""
    supported_channels = lit(CLIENT_CHANNELS)
    enabled_channels = array_intersect(
        supported_channels, coalesce("channels", supported_channels)
    )
    return accounts.select("client_id", explode(enabled_channels).alias("channel"))


def build_event_notifications(
    events: DataFrame, client_sites: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one pending notification per event, recipient and channel."""
    messages = events.select(*_EVENT_KEY, "event_type", "location_id")
    notifications = _fan_out_to_recipients(
        messages.withColumn("id", stable_id(*_EVENT_KEY)), client_sites, accounts
    )
    return notifications.selectExpr(*schemas.OUTBOX, "0L AS attempts")


def build_resolution_notifications(
    ended_episodes: DataFrame, client_sites: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one pending notification per ended episode, recipient and channel.

    The id derives from the detection, so an episode that seems to end repeatedly is reported once.
    """
    messages = ended_episodes.withColumn(
        "id", concat(stable_id(*_EVENT_KEY), lit(":ended"))
    )
    return _fan_out_to_recipients(messages, client_sites, accounts).select(
        *schemas.RESOLUTION_OUTBOX
    )


def build_risk_notifications(
    detections: DataFrame,
    flagged_days: DataFrame,
    supply_links: DataFrame,
    client_sites: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Build pending indirect alerts for direct downstream sites' clients and geo alerts for the team."""
    dated_detections = detections.withColumn(
        "alert_date", to_utc_date("event_timestamp")
    )
    indirect_alerts = build_indirect_alerts(
        dated_detections, supply_links, client_sites, carried=("country", "alert_date")
    )
    client_alerts = lookup(
        indirect_alerts, get_client_channels(accounts), "client_id", "inner"
    )
    geo_alerts = flagged_days.selectExpr(
        "'geo_risk' AS alert_kind",
        "country",
        "detection_date AS alert_date",
        "'email' AS channel",
    )
    notifications = union_all(
        client_alerts.selectExpr("*", *_CLIENT_RECIPIENT_EXPRS),
        geo_alerts.selectExpr("*", *_TEAM_RECIPIENT_EXPRS),
    )
    alert_id = stable_id(
        "alert_kind", "country", "alert_date", *_EVENT_KEY, "downstream_location_id"
    )
    return (
        notifications.withColumn("id", alert_id)
        .selectExpr("*", *_PENDING_NOTIFICATION_EXPRS)
        .select(*schemas.RISK_OUTBOX)
    )


def _fan_out_to_recipients(
    messages: DataFrame, client_sites: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Expand site messages, each with an ``id``, to one row per recipient and channel.

    The team is ``stage`` 1 and clients are stage 2, because the team must be notified first.
    """
    client_site_pairs = get_client_site_pairs(client_sites)
    recipients = materialize(
        lookup(client_site_pairs, get_client_channels(accounts), "client_id", "inner")
    )
    team_messages = messages.withColumn(
        "channel", explode(lit(TEAM_CHANNELS))
    ).selectExpr("*", *_TEAM_RECIPIENT_EXPRS)
    client_messages = fan_out(messages, recipients, "location_id").selectExpr(
        "*", *_CLIENT_RECIPIENT_EXPRS
    )
    return team_messages.unionByName(client_messages.drop("client_id")).selectExpr(
        "*", *_PENDING_NOTIFICATION_EXPRS
    )


def get_delivery_status_updates(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return notifications with new delivery attempts in ``receipts``, with their updated status.

    ``receipts`` must contain either all of a notification's receipts or none of them.
    """
    join_keys = [*_EVENT_KEY, "recipient_type", "recipient_id", "channel"]
    recipient_id = expr("if(recipient_type = 'internal', 'team', string(client_id))")
    receipt_summary = (
        receipts.filter("status IN ('sent', 'failed')")
        .withColumn("recipient_id", recipient_id)
        .filter(all_present(join_keys))
        .groupBy(*join_keys)
        .agg(
            expr("count(DISTINCT receipt_id) AS receipts"),
            expr("max(struct(received_at, receipt_id, status)) AS latest"),
        )
    )
    status_columns = {
        "status": col("latest.status"),
        "sent_at": expr("if(latest.status = 'sent', latest.received_at, NULL)"),
        "attempts": col("receipts"),
    }
    changed = outbox.join(receipt_summary, join_keys).filter(
        "NOT receipts <=> attempts"
    )
    return changed.withColumns(status_columns).select(*outbox.columns)


def with_release_flag(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``is_released``, which marks the notifications that can be sent.

    Team notifications are always released. Client notifications are held until the gateway reports
    the document's alert as sent. Each document has only one alert, so it also releases all later
    events.
    """
    sent_alerts = receipts.filter("status = 'sent'").selectExpr(
        "source_document_id", "true AS team_knows"
    )
    joined = lookup(outbox, sent_alerts.distinct(), "source_document_id")
    return joined.selectExpr(
        *outbox.columns, "stage = 1 OR team_knows IS TRUE AS is_released"
    )


def build_team_digest(
    episodes: DataFrame, sites: DataFrame, client_sites: DataFrame
) -> DataFrame:
    """Return each detection with its site's name and full, sorted client list.

    Each list is a single array value, so it is built only for reported sites, once per site.
    """
    reported_sites = episodes.select("location_id").distinct()
    clients_by_site = (
        lookup(client_sites, reported_sites, "location_id", "left_semi")
        .groupBy("location_id")
        .agg(expr("sort_array(collect_set(client_id)) AS clients"))
    )
    site_details = sites.select("location_id", "site_name").join(
        clients_by_site, "location_id", "left"
    )
    return lookup(episodes, site_details, "location_id").selectExpr(
        *_EVENT_KEY,
        "location_id",
        "site_name",
        "country",
        "issue_date",
        "coalesce(clients, array()) AS affected_clients",
        "bigint(coalesce(array_size(clients), 0)) AS client_count",
    )


def build_indirect_alerts(
    episodes: DataFrame,
    supply_links: DataFrame,
    client_sites: DataFrame,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Fan out each detection, with its ``carried`` columns, to clients one hop downstream."""
    upstream_col = "upstream_location_id"
    downstream_col = "downstream_location_id"
    detections = episodes.selectExpr(
        *_EVENT_KEY, *carried, f"location_id AS {upstream_col}"
    )
    edges = (
        supply_links.filter(f"{upstream_col} <> {downstream_col}")
        .select(upstream_col, downstream_col)
        .distinct()
    )
    affected_edges = lookup(
        edges, detections.select(upstream_col).distinct(), upstream_col, "left_semi"
    )

    client_site_pairs = get_client_site_pairs(client_sites)
    downstream_clients = client_site_pairs.withColumnRenamed(
        "location_id", downstream_col
    )
    direct_clients = client_site_pairs.selectExpr(
        "client_id", f"location_id AS {upstream_col}", "true AS direct"
    )
    affected_clients = lookup(
        fan_out(materialize(affected_edges), downstream_clients, downstream_col),
        direct_clients,
        ["client_id", upstream_col],
    )
    return fan_out(detections, materialize(affected_clients), upstream_col).selectExpr(
        *_EVENT_KEY,
        upstream_col,
        downstream_col,
        "client_id",
        "'indirect' AS alert_kind",
        "direct IS TRUE AS also_direct",
        *carried,
    )
