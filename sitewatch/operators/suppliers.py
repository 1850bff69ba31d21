"""Supplier eligibility per client, and exposure to upstream sites with active reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitewatch.functions.dates import date_literal
from sitewatch.operators.graph import find_nearest_origins
from sitewatch.operators.joins import lookup
from sitewatch.operators.notifications import get_client_site_pairs

DEFAULT_GRACE_MONTHS = 12


def get_supplier_eligibility(
    status: DataFrame,
    client_sites: DataFrame,
    accounts: DataFrame,
    as_of_date: date | None,
) -> DataFrame:
    """Return each client's suppliers with their status and ``eligibility`` under its grace period.

    A site is 'blocked' while it has an active report, 'in_grace' during the grace period after its
    last resolution, 'unknown' if it appears in no valid export row, and 'eligible' otherwise.
    """
    grace_months = f"if(grace_months >= 0, grace_months, {DEFAULT_GRACE_MONTHS})"
    client_settings = accounts.selectExpr(
        "client_id", "regions", f"{grace_months} AS grace_months"
    )
    suppliers = lookup(
        get_client_site_pairs(client_sites), client_settings, "client_id", "inner"
    )
    eligible_from = (
        "if(active_ncr_count = 0, add_months(last_resolved_date, grace_months), NULL)"
    )
    eligibility = f"""CASE WHEN active_ncr_count IS NULL THEN 'unknown'
                           WHEN active_ncr_count > 0 THEN 'blocked'
                           WHEN eligible_from > {date_literal(as_of_date)} THEN 'in_grace'
                           ELSE 'eligible' END"""
    return (
        lookup(suppliers, status, "location_id")
        .withColumn("eligible_from", expr(eligible_from))
        .withColumn("eligibility", expr(eligibility))
    )


def build_client_summary(
    supplier_eligibility: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count each client's suppliers by eligibility and sum their active reports."""
    count_exprs = {"suppliers": "count(*)"}
    for status in ("blocked", "in_grace", "eligible", "unknown"):
        count_exprs[f"{status}_suppliers"] = f"count_if(eligibility = '{status}')"
    count_exprs["active_reports"] = "sum(active_ncr_count)"
    totals = supplier_eligibility.groupBy("client_id").agg(
        *(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()),
        expr("max(last_ncr_date) AS last_ncr_date"),
    )
    return (
        accounts.select("client_id")
        .join(totals, "client_id", "left")
        .fillna(0, list(count_exprs))
    )


def find_exposed_sites(episodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return locations downstream of a site with an active report, with the nearest such site."""
    origins = episodes.filter("resolved_at IS NULL").selectExpr("location_id AS node")
    edges = links.selectExpr(
        "upstream_location_id AS tail", "downstream_location_id AS head"
    )
    return find_nearest_origins(origins, edges).selectExpr(
        "node AS location_id", "int(hops) AS hops", "origin AS origin_location_id"
    )
