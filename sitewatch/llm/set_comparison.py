"""Exact all-pairs Jaccard comparison within candidate groups of any size.

Each group is keyed by a central member, its hub. Pairs exist only as a matrix inside a task of
bounded size, and each task returns one edge per member, so the output is never quadratic.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from sitewatch.llm.arrays import is_run_start
from sitewatch.operators.joins import lookup
from sitewatch.session import materialize, materialize_counted

BLOCK_SETS = 384

# Larger sets count proportionally more towards a block's capacity.
TYPICAL_SET_SIZE = 1024

_MATRIX_COLUMNS = 2048


def find_spanning_edges(
    candidate_groups: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same components as all similar pairs in each group.

    ``candidate_groups`` has ``hub``, ``doc_id`` and ``n_shingles``; ``sets`` has ``doc_id`` and
    ``shingles``. Each group is split into blocks, with the hub replicated to every block; most
    groups fit in one. In larger groups, members connected to the hub need no further comparison
    with each other, and members with too many unique shingles to match anything are pruned. Only
    the remaining members are compared against the other blocks.
    """
    group_stats = candidate_groups.groupBy("hub").agg(
        expr(f"{_block_count_sql('true', block_sets)} AS blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    members = materialize(lookup(candidate_groups, group_stats, "hub", "inner"))
    block_sql = "array(pmod(xxhash64(doc_id), blocks))"
    tiles = members.selectExpr(
        "hub",
        "doc_id",
        f"explode(if(doc_id = hub, sequence(0, blocks - 1), {block_sql})) AS tile",
    )
    edges = materialize(_compare_tiles(tiles, sets, threshold).distinct())

    large_groups = lookup(
        members.filter("blocks > 1"), edges, ["hub", "doc_id"], "inner"
    )
    large_groups, num_unlinked = materialize_counted(
        large_groups.withColumn("loose", expr("leader <> hub")), "loose"
    )
    if num_unlinked:
        candidates = materialize(_prune_by_overlap_bound(large_groups, sets, threshold))
        edges = edges.union(
            _compare_tiles(_build_cross_tiles(candidates, block_sets), sets, threshold)
        )
    return materialize(
        edges.filter("doc_id <> leader").selectExpr("doc_id AS a", "leader AS b")
    )


def _block_count_sql(condition: str, block_sets: int) -> str:
    """Build a SQL aggregate for the number of blocks needed by members matching ``condition``."""
    total_size_sql = (
        f"sum(if({condition}, greatest(n_shingles, {TYPICAL_SET_SIZE}), 0))"
    )
    return f"least(ceil({total_size_sql} / {block_sets * TYPICAL_SET_SIZE}), ceil(count_if({condition}) / 2))"


def _prune_by_overlap_bound(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members whose Jaccard upper bound is below the threshold.

    The bound assumes that a single other member contains all of the member's shared shingles.
    """
    shingles = lookup(
        members.select("hub", "doc_id"), sets, "doc_id", "inner"
    ).selectExpr("hub", "doc_id", "explode(shingles) AS shingle")
    unique_counts = (
        shingles.groupBy("hub", "shingle")
        .agg(count("*").alias("owners"), F.min("doc_id").alias("doc_id"))
        .filter("owners = 1")
        .groupBy("hub", "doc_id")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    min_union = col("n_shingles") + greatest("smallest", max_overlap) - max_overlap
    can_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    return lookup(members, unique_counts, ["hub", "doc_id"]).filter(can_match)


def _build_cross_tiles(members: DataFrame, block_sets: int) -> DataFrame:
    """Pair each block of members not connected to the hub with itself and every other block."""
    block_counts = members.groupBy("hub").agg(
        expr(f"{_block_count_sql('loose', block_sets)} AS loose_blocks"),
        expr(f"{_block_count_sql('NOT loose', block_sets)} AS tied_blocks"),
    )
    block_sql = """if(loose, pmod(xxhash64(doc_id), loose_blocks),
                  loose_blocks + pmod(xxhash64(doc_id), tied_blocks))"""
    other_blocks_sql = "sequence(0, loose_blocks + if(loose, tied_blocks, 0) - 1)"
    return (
        lookup(members, block_counts.filter("loose_blocks > 0"), "hub", "inner")
        .selectExpr(
            "hub",
            "doc_id",
            f"{block_sql} AS block",
            f"explode({other_blocks_sql}) AS other",
        )
        .selectExpr(
            "hub",
            "doc_id",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
        )
    )


def _compare_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each member's ``leader`` per tile: the hub if connected, else its component's min id."""

    def assign_leaders(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        tile = tile.take(np.lexsort((ids, ids != tile["hub"].to_numpy())))
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        intersection = _count_intersections(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes
        )
        union = sizes[:, None] + sizes - intersection
        roots = _find_component_roots(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        return tile.select(["hub", "doc_id"]).append_column(
            "leader", tile["doc_id"].take(roots)
        )

    with_shingles = lookup(tiles, sets, "doc_id", "inner")
    return with_shingles.groupBy("hub", "tile").applyInArrow(
        assign_leaders, "hub long, doc_id long, leader long"
    )


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    order = np.argsort(shingles)
    run_starts = is_run_start(shingles[order])
    repeated = ~(run_starts & np.append(run_starts[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[repeated]]
    columns = np.cumsum(run_starts[repeated]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        batch = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
