"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in nearly the same order. Each vector is represented by its
nearest pivots in order, stored in the first pivot's cell, and added to each pivot's posting list.
A query probes the cells of its nearest pivots, computes the Spearman footrule distance to their
vectors, and reranks those within a radius by exact distance. The probe count and radius needed
for a target recall are tuned on the data against brute-force search.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    mode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sitewatch.llm import pivot_files
from sitewatch.llm.arrays import matrix_to_list_array
from sitewatch.operators.ranking import first_per_key, top_per_key
from sitewatch.session import materialize, materialize_counted

# A task holds one segment and one block of queries, of about these sizes.
SEGMENT_VECTORS = 2048
BLOCK_QUERIES = 1024

# Oversample pivot candidates, because duplicate vectors yield only one pivot.
SAMPLES_PER_PIVOT = 4

_NEAREST_FIRST = "score, vec_id"


@dataclass(frozen=True)
class PermutationIndex:
    """The indexed ``segments``, the segment count per cell, and the search parameters."""

    pivots: np.ndarray
    prefix_length: int
    segments: DataFrame
    cell_segments: list[int]
    probes: int
    radius: float = math.inf
    measured_recall: float = 1.0


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with an id and a finite, non-zero ``embedding``."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
           AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    return first_per_key(vectors, "vec_id", "vector")


def build_index(
    df: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    pivot_count: int = 256,
    prefix_length: int = 192,
    num_tuning_queries: int = 200,
    segment_vectors: int = SEGMENT_VECTORS,
) -> PermutationIndex:
    """Index all valid vectors and tune the search for the target ``recall`` at ``k``.

    Takes two hash-based samples. The pivots are the first distinct vectors in a sample of
    ``SAMPLES_PER_PIVOT * pivot_count``. The exact neighbours of ``num_tuning_queries`` sampled
    vectors determine the probe count, the radius and ``measured_recall``.

    Vectors are skipped if they are null or zero, contain a null or non-finite value, have no id,
    or differ from the most common dimension. For duplicate ids, the vector that sorts first is kept.
    """
    if not (
        0 < prefix_length <= 256
        and 0 < pivot_count < 2**15
        and 0 < segment_vectors <= 2**15
    ):
        raise ValueError(
            "A prefix has up to 256 pivots; pivots and segments stay within 32,768"
        )
    vectors = materialize(select_valid_vectors(df))
    dimensions = vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0]
    if dimensions is None:
        empty_segments = df.sparkSession.createDataFrame([], pivot_files.SEGMENT_SCHEMA)
        return PermutationIndex(np.zeros((1, 0)), 1, empty_segments, [0], probes=1)

    vectors = vectors.filter(F.size("vector") == dimensions)
    pivots = _distinct_pivots(vectors, pivot_count)
    prefix_length = min(prefix_length, len(pivots))
    entries = materialize(_with_prefix(vectors, pivots, prefix_length))
    cell_entries = entries.withColumn("cell", expr("int(prefix[0])"))
    cell_segments = _count_splits_per_cell(cell_entries, len(pivots), segment_vectors)
    segments = (
        cell_entries.withColumn("segment", _assign_split(cell_segments))
        .groupBy("cell", "segment")
        .applyInArrow(
            lambda members: pivot_files.build_segment(len(pivots), members),
            pivot_files.SEGMENT_SCHEMA,
        )
    )
    index = PermutationIndex(
        pivots, prefix_length, materialize(segments), cell_segments, probes=len(pivots)
    )
    return _tune_index(
        index, materialize(_sample(entries, num_tuning_queries, seed=1)), k, recall
    )


def nearest_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the Euclidean
    distance in double precision, with ties broken by the smaller id. Self-matches are excluded.
    A query with fewer than ``k`` results falls back to exhaustive search, so it returns fewer only
    if the index has too few vectors. Invalid query vectors and queries against an empty index
    return no rows.
    """
    valid_queries = select_valid_vectors(queries).filter(
        F.size("vector") == index.pivots.shape[1]
    )
    valid_queries = materialize(
        _with_prefix(valid_queries, index.pivots, index.prefix_length)
    )
    hits = materialize(_search(index, valid_queries, k))
    complete_ids = hits.filter(f"rank = {k}").select("query_id")
    incomplete, count = materialize_counted(
        valid_queries.join(complete_ids, expr("vec_id = query_id"), "anti")
    )
    if count:
        hits = hits.join(complete_ids, "query_id", "semi").unionByName(
            _search(with_exhaustive_search(index), incomplete, k)
        )
    return hits.select("query_id", "rank", "vec_id", "score")


def with_exhaustive_search(index: PermutationIndex) -> PermutationIndex:
    """Return a copy of the index configured to compare each query with every vector."""
    return replace(
        index, probes=len(index.pivots), radius=math.inf, measured_recall=1.0
    )


def _tune_index(
    index: PermutationIndex, tuning_queries: DataFrame, k: int, recall: float
) -> PermutationIndex:
    """Tune the probe count and radius, splitting the allowed recall loss evenly between them."""
    ground_truth = (
        _search(index, tuning_queries, k).select("probe", "footrule").toArrow()
    )
    if not len(ground_truth):
        return index
    required = np.stack(
        [ground_truth["probe"].to_numpy(), ground_truth["footrule"].to_numpy()], axis=1
    )
    limits = np.quantile(required, (1 + recall) / 2, axis=0, method="higher")
    measured_recall = float((required <= limits).all(axis=1).mean())
    return replace(
        index,
        probes=int(limits[0]),
        radius=int(limits[1]),
        measured_recall=measured_recall,
    )


def _search(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """Cogroup each cell's query blocks with each of its segments, and merge the top ``k`` hits."""
    num_cells = len(index.pivots)
    radius = index.radius
    probed_cells = F.slice(col("prefix").cast("array<int>"), 1, index.probes)
    if index.probes > index.prefix_length:
        probed_cells = sequence(lit(0), lit(num_cells - 1))
    cell_queries = queries.withColumn("cell", explode(probed_cells))
    cell_blocks = _count_splits_per_cell(cell_queries, num_cells, BLOCK_QUERIES)
    cell_queries = cell_queries.withColumn("block", _assign_split(cell_blocks))
    group_keys = "cell", "segment", "block"
    hits = (
        index.segments.withColumn("block", _explode_splits(cell_blocks))
        .groupBy(*group_keys)
        .cogroup(
            cell_queries.withColumn(
                "segment", _explode_splits(index.cell_segments)
            ).groupBy(*group_keys)
        )
        .applyInArrow(
            lambda segment, block: pivot_files.search_segment(
                k, radius, segment, block
            ),
            pivot_files.HITS_SCHEMA,
        )
    )
    return top_per_key(hits, "query_id", _NEAREST_FIRST, k, "rank")


def _sample(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic sample: the ``size`` rows with the lowest id hashes.

    A limit alone would send that many rows from every partition to one task, so rows are first
    filtered by a hash cutoff that leaves enough of them with a margin of six standard deviations.
    """
    fraction = (math.sqrt(size) + 6) ** 2 / vectors.count()
    cutoff = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    id_hash = xxhash64("vec_id", lit(seed))
    return vectors.filter(id_hash <= cutoff).orderBy(id_hash).limit(size)


def _distinct_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    sample = _sample(vectors, SAMPLES_PER_PIVOT * count, seed=0).toArrow()
    candidates = pivot_files.to_matrix(sample["vector"])
    _, unique_idx = np.unique(candidates, axis=0, return_index=True)
    return candidates[np.sort(unique_idx)[:count]]


def _with_prefix(vectors: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    @arrow_udf("array<short>")
    def prefix_udf(column: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            pivot_files.nearest_pivots(pivot_files.to_matrix(column), pivots, length)
        )

    return vectors.withColumn("prefix", prefix_udf("vector"))


def _count_splits_per_cell(
    df: DataFrame, num_cells: int, rows_per_split: int
) -> list[int]:
    counts = dict(df.groupBy("cell").count().collect())
    return [
        math.ceil(counts.get(cell, 0) / rows_per_split) for cell in range(num_cells)
    ]


def _split_count_for_cell(split_counts: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, split_counts))})[cell]")


def _assign_split(split_counts: list[int]) -> Column:
    return pmod(xxhash64("vec_id"), _split_count_for_cell(split_counts)).cast("int")


def _explode_splits(split_counts: list[int]) -> Column:
    count = _split_count_for_cell(split_counts)
    return explode(when(count > 0, sequence(lit(0), count - 1)))
