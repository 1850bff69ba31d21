"""Connected components and multi-source shortest paths, in few iterations with no depth limit."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from sitewatch.operators.joins import lookup, union_all
from sitewatch.session import materialize, materialize_counted

# Number of edges a task contracts at a time, regardless of partition size.
EDGE_BATCH_SIZE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, given edge columns ``a`` and ``b``.

    The component id is an arbitrary member. In each iteration, every task contracts its local
    subgraph to root nodes (``leader``). Roots that share a node form the next, smaller graph. A
    node has at most one root per subgraph, so no group grows with the degree of a hub.
    """
    levels = []
    id_type = edges.schema["a"].dataType.simpleString()
    while True:
        # Choose roots by hash: with sorted ids, a chain would shrink by one node per iteration.
        seed = len(levels) // 2
        neighbours = (
            edges.where("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", "a")
            .sortWithinPartitions("a", "b")
            .selectExpr(
                "a",
                "b",
                f"xxhash64(a, {seed}) AS a_lot",
                f"xxhash64(b, {seed}) AS b_lot",
            )
        )
        roots = neighbours.mapInPandas(
            _find_partition_roots, f"node {id_type}, leader {id_type}"
        )
        roots = roots.repartition("node").distinct()
        min_root = f"first(leader) OVER (PARTITION BY node ORDER BY xxhash64(leader, {seed}), leader)"
        level, unmerged_count = materialize_counted(
            roots.withColumn("component", expr(min_root)), "leader <> component"
        )
        levels.append(level.where("leader = component").select("node", "component"))
        if not unmerged_count:
            break
        edges = level.selectExpr("leader AS a", "component AS b").distinct()

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        merged = lookup(level, parent_labels, "component")
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _find_partition_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _find_component_roots(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _find_component_roots(pd.concat(buffer))


def _find_component_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a batch of edges to the node with the lowest hash in its component."""
    endpoints = np.r_[edges["a"], edges["b"]]
    hashes = np.r_[edges["a_lot"], edges["b_lot"]]
    nodes = pd.Index(pd.unique(endpoints[np.argsort(hashes)]))
    a, b = nodes.get_indexer(endpoints).reshape(2, -1)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pd.DataFrame({"node": nodes, "leader": nodes[parent]})


def find_nearest_origins(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Find the nearest ``origin`` of each reachable ``node`` by ``hops``, breaking ties by origin.

    ``origins`` has the column ``node``; ``links`` has ``tail`` and ``head``. Each iteration relaxes
    the outgoing links of nodes whose route just improved. It also shortcuts every tail with a
    single predecessor, which halves chain lengths. A node no farther than the nearest improved
    node is settled, so it is removed along with its links and the graph keeps shrinking.
    """
    links, link_count = materialize_counted(
        links.where("tail <> head")
        .selectExpr("tail", "head", "1L AS length", "false AS is_new")
        .distinct()
    )
    routes = origins.selectExpr("node", "struct(0L AS hops, node AS origin) AS offered")
    routes = routes.withColumn("known", expr("if(false, offered, NULL)"))
    settled_routes = []
    while True:
        incoming_links = links.selectExpr("head AS node", "struct(tail, length) AS way")
        summary = (
            union_all(routes, incoming_links)
            .groupBy("node")
            .agg(
                expr("least(min(offered), min(known)) AS route"),
                expr("NOT least(min(offered), min(known)) <=> min(known) AS improved"),
                expr("min(way) AS way"),
                expr("min(way.tail) = max(way.tail) AS single_way"),
            )
        )
        nodes = materialize(summary)
        reached = nodes.where("route IS NOT NULL").select("node", "route")
        frontier_hops = nodes.where("improved").agg(F.min("route.hops")).first()[0]
        if frontier_hops is None:
            by_node = union_all(reached, *settled_routes).groupBy("node")
            return by_node.agg(expr("min(route) AS route")).selectExpr(
                "node", "route.*"
            )

        is_settled = expr(f"(route.hops <= {frontier_hops}) IS TRUE")
        settled_routes.append(reached.where(is_settled))
        outgoing = materialize(
            lookup(links, nodes.withColumnRenamed("node", "tail"), "tail", "inner")
        )
        candidates = outgoing.where(
            "route IS NOT NULL AND (improved OR is_new)"
        ).selectExpr(
            "head AS node",
            "struct(route.hops + length AS hops, route.origin) AS offered",
        )
        # Keep a settled node's route for as long as a shortcut may give it a new link.
        settled_tails = outgoing.where(is_settled).selectExpr("tail AS node", "route")
        known_routes = reached.where(~is_settled).union(settled_tails)
        routes = union_all(candidates, known_routes.withColumnRenamed("route", "known"))
        # A shortest path cannot be longer than the number of links; only a cycle can exceed it.
        links = (
            outgoing.where(~is_settled & isnotnull("way"))
            .selectExpr(
                "if(single_way, way.tail, tail) AS tail",
                "head",
                "length + if(single_way, way.length, 0) AS length",
                "single_way AS is_new",
            )
            .where(f"tail <> head AND length <= {link_count}")
        )
