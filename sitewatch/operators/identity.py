"""Entity resolution: group ids and registry entries by physical site, and sites by company."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sitewatch.operators.graph import connected_components
from sitewatch.operators.joins import lookup
from sitewatch.schemas import REPORT
from sitewatch.session import materialize

# Prefix node ids with their type, since a location id may equal a registry id or an owner id.
_SITE_NODE = "concat('site:', location_id)"
_REGISTRY_NODE = "concat('registry:', registry_site_id)"
_OWNER_NODE = "concat('owner:', organisation_id)"


def identity_clusters(
    sites: DataFrame, registry: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Cluster sites and entries transitively by shared location ids and confirmed merges."""
    members = sites.selectExpr(
        "'site' AS member_kind", "location_id AS member_id", f"{_SITE_NODE} AS node"
    ).union(registry.selectExpr("'registry'", "registry_site_id", _REGISTRY_NODE))
    members = _with_component(
        members, _build_edges(sites, registry, decisions.filter("decision = 'merge'"))
    )
    clusters = members.groupBy("component").agg(
        expr(
            """coalesce(min(member_id) FILTER (WHERE member_kind = 'registry'), min(member_id))
                  AS cluster_id"""
        ),
        expr("count(*) AS cluster_size"),
    )
    return lookup(members, clusters, "component", "inner").drop("component")


def company_membership(
    sites: DataFrame, documents: DataFrame, registry: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Group sites connected by owners, registry entries or curator links, and count their reports.

    Each owner is a separate node, so a company with n sites adds n edges instead of n squared.
    """
    owner_edges = sites.filter("organisation_id <> ''").selectExpr(
        _SITE_NODE, _OWNER_NODE
    )
    edges = _build_edges(
        sites, registry, decisions.filter("decision IN ('merge', 'link')")
    ).union(owner_edges)
    report_counts = (
        documents.filter(f"document_type = '{REPORT}'").groupBy("location_id").count()
    )
    nodes = sites.selectExpr("location_id", f"{_SITE_NODE} AS node")
    members = _with_component(nodes.join(report_counts, "location_id", "left"), edges)
    groups = members.groupBy("component").agg(
        expr("min(location_id) AS group_id"),
        expr("count(*) AS group_sites"),
        expr("coalesce(sum(count), 0) AS group_reports"),
    )
    return lookup(members, groups, "component", "inner").drop("component", "count")


def _build_edges(
    sites: DataFrame, registry: DataFrame, decisions: DataFrame
) -> DataFrame:
    pair_key = "location_id", "registry_site_id"
    pairs = registry.select(*pair_key).union(decisions.select(*pair_key))
    valid_pairs = lookup(pairs, sites.select("location_id"), "location_id", "left_semi")
    return valid_pairs.selectExpr(f"{_SITE_NODE} AS a", f"{_REGISTRY_NODE} AS b")


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = members.join(connected_components(edges), "node", "left")
    component_id = coalesce("component", "node")
    return materialize(labelled.withColumn("component", component_id).drop("node"))
