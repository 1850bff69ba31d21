import random
from collections import defaultdict
from itertools import pairwise
from unittest import mock

import pytest

from sitewatch.operators import graph
from sitewatch.session import scanned_bytes
from tests.support import brute_force
from tests.support.tables import assert_rows


def edge_case_graph():
    """Return an edge list covering a long chain, a hub, cycles and a random subgraph.

    Also includes duplicate edges, a self-loop and null endpoints.
    """
    rng = random.Random(7)
    edges = list(pairwise(f"chain{n:04d}" for n in range(1500)))
    edges += [("hub", f"spoke{n}") for n in range(400)]
    edges += [
        (f"ring{size}-{n}", f"ring{size}-{(n + 1) % size}")
        for size in (3, 8)
        for n in range(size)
    ]
    edges += [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(260)]
    return [*edges, *edges[:5], ("alone", "alone"), ("hub", None), (None, "n1")]


@pytest.mark.parametrize("coalesced", [True, False])
def test_connected_components_match_union_find_regardless_of_coalescing(
    spark, settings, coalesced
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesced})
    edges = edge_case_graph()
    valid_edges = [(a, b) for a, b in edges if a and b and a != b]
    expected = brute_force.connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels = graph.connected_components(edges_df).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(expected)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())


def test_nearest_origins_match_bfs_in_few_iterations(spark):
    edges = edge_case_graph()
    origins = [
        "chain0000",
        "chain0200",
        "hub",
        "ring8-2",
        "n1",
        "n2",
        "n3",
        "n30",
        "n30",
        "nowhere",
    ]
    with mock.patch.object(graph, "lookup", wraps=graph.lookup) as iteration_spy:
        result = graph.find_nearest_origins(
            spark.createDataFrame([(origin,) for origin in origins], "node string"),
            spark.createDataFrame(edges, "tail string, head string"),
        )
    assert_rows(result, brute_force.nearest_origins(origins, edges))
    assert iteration_spy.call_count < 20


def test_nearest_origins_on_small_random_graphs_with_chains_and_shortcuts(spark):
    rng, edges, origins = random.Random(3), [], []
    for graph_id in range(150):
        nodes = [f"{graph_id}-{n}" for n in rng.sample(range(25), 25)]
        edges += [pair for pair in pairwise(nodes) if rng.random() < 0.95]
        edges += [tuple(rng.sample(nodes, 2)) for _ in range(graph_id % 12)]
        origins += rng.sample(nodes, 1 + graph_id % 3)
    result = graph.find_nearest_origins(
        spark.createDataFrame([(origin,) for origin in origins], "node string"),
        spark.createDataFrame(edges, "tail string, head string"),
    )
    assert_rows(result, brute_force.nearest_origins(origins, edges))


def test_plan_size_estimate_stays_small_for_deep_graph_without_linear_chains(spark):
    edges = [
        (f"{level}{a}", f"{level + 1}{b}")
        for level in range(59)
        for a in "xy"
        for b in "xy"
    ]
    result = graph.find_nearest_origins(
        spark.createDataFrame([("0x",), ("0y",)], "node string"),
        spark.createDataFrame(edges, "tail string, head string"),
    )
    assert scanned_bytes(result) < 1 << 20
    assert_rows(result, brute_force.nearest_origins(["0x", "0y"], edges))


def build_site_graph(sql, decisions):
    site_nodes = [("site", row["location_id"]) for row in sql.rows("silver_sites")]
    registry_nodes = [
        ("registry", row["registry_site_id"]) for row in sql.rows("site_registry")
    ]
    links = sql.rows("site_registry") + [
        verdict for verdict in sql.rows("verdicts") if verdict["decision"] in decisions
    ]
    edges = [
        (("site", link["location_id"]), ("registry", link["registry_site_id"]))
        for link in links
    ]
    return site_nodes + registry_nodes, [
        edge for edge in edges if edge[0] in site_nodes
    ]
