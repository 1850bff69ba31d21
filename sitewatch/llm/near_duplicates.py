"""Near-duplicate document detection using a Chosen Path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node selects a MinHash function based on its path from the root, and splits its documents
by their value under that function. Two documents take the same branch with a probability equal to
their Jaccard similarity. A node stops splitting once it is small, and its documents are then
compared exhaustively on their full shingle sets. Independent trees raise recall to the target.
"""

from fractions import Fraction
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, xxhash64

from sitewatch.llm.arrays import to_list_array, sizes_to_offsets, mix64
from sitewatch.llm.corpus import map_chunks, keep_ids, select_texts, exclude_ids
from sitewatch.llm.set_comparison import BLOCK_SETS, find_spanning_edges
from sitewatch.llm.shingles import compute_minhashes, shingle_sets
from sitewatch.operators.graph import connected_components
from sitewatch.operators.joins import lookup, union_all
from sitewatch.operators.ranking import first_per_key
from sitewatch.session import materialize

NUM_MINHASHES = 128
MAX_TREES = 2_000

# Node sizes are first counted at this depth; shallower nodes can collide on a common phrase alone.
MIN_DEPTH = 4
MAX_DEPTH = 6
_BRANCH_BITS = 16

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, nodes array<long>, turns array<long>"
)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 32,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Documents match if the Jaccard
    similarity of their shingle sets is at least ``threshold``. Each connected component is
    identified by its smallest id, and only that document is kept. There are no false positives,
    identical sets always match, and a pair exactly at the threshold is found with probability at
    least ``recall``. Nodes with up to ``leaf_size`` documents are not split, and each task compares
    about ``2 * block_sets`` sets at a time.

    A text with fewer than ``shingle_words`` words forms one shingle. Rows with null or blank text
    or a null id match nothing and are kept; a null id gives a null component. Long texts are not
    truncated. Rows with the same id are treated as one document. Empty input gives empty output.
    """
    trees = min_trees_for_recall(threshold, recall)
    texts = select_texts(docs)
    sketches = materialize(
        map_chunks(
            texts, partial(_compute_sketches, shingle_words, trees), _SKETCH_SCHEMA
        )
    )
    unique_sketches = materialize(
        first_per_key(sketches.filter("digest IS NOT NULL"), "digest", "doc_id")
    )

    candidate_groups = materialize(
        _merge_leaves_by_hub(_build_lsh_leaves(unique_sketches, leaf_size))
    )
    candidate_texts = (
        keep_ids(texts, candidate_groups)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    sets = map_chunks(
        candidate_texts,
        partial(_shingle_chunk, shingle_words),
        "doc_id long, shingles array<long>",
    )
    edges = find_spanning_edges(
        candidate_groups,
        materialize(sets),
        Fraction(threshold).limit_denominator(10_000),
        block_sets,
    )

    components = lookup(
        unique_sketches.select("digest", "doc_id"),
        _min_id_per_component(edges),
        "doc_id",
    )
    components = components.selectExpr(
        "digest", "coalesce(smallest, doc_id) AS smallest"
    )
    return lookup(
        sketches.select("doc_id", "n_shingles", "digest"), components, "digest"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "doc_id <=> coalesce(smallest, doc_id) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate documents with ``near_duplicates``, preserving all input columns."""
    return exclude_ids(docs, near_duplicates(docs, **kwargs).filter("NOT kept"))


def min_trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees needed to reach ``recall`` for a pair at the threshold.

    A pair counts as found if it shares a node at ``MAX_DEPTH``. All trees use the same MinHash
    signature, so the probability is summed over the number of matching signature values.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [float(comb(NUM_MINHASHES, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    miss_probs = 1 - (match_counts / NUM_MINHASHES) ** MAX_DEPTH
    for trees in range(1, MAX_TREES + 1):
        if match_pmf @ miss_probs**trees <= 1 - recall:
            return trees
    raise ValueError(
        f"A recall of {recall} at {threshold} needs more than {MAX_TREES} trees"
    )


def _compute_sketches(shingle_words: int, trees: int, chunk: pa.RecordBatch) -> dict:
    """Compute each document's shingle count, 128-bit shingle set digest and path in every tree."""
    shingles, offsets = shingle_sets(chunk["text"], shingle_words)
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    starts = offsets[:-1][non_empty]
    digests = np.zeros((len(sizes), 2), np.uint64)
    digests[non_empty] = np.add.reduceat([shingles, mix64(shingles)], starts, axis=1).T
    is_valid = non_empty & chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    nodes, branches = _compute_tree_paths(
        compute_minhashes(shingles, starts, NUM_MINHASHES), trees
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "digest": pa.array(
            [digest.tobytes() for digest in digests], pa.binary(), mask=~is_valid
        ),
        "nodes": to_list_array(
            nodes.ravel().view(np.int64), sizes_to_offsets(non_empty * trees)
        ),
        "turns": to_list_array(
            branches.ravel().view(np.int64), sizes_to_offsets(non_empty * trees)
        ),
    }


def _compute_tree_paths(
    minhashes: np.ndarray, trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node at ``MIN_DEPTH`` and the bit-packed branches below it, per set and tree."""
    node = np.tile(mix64(np.arange(trees)), (len(minhashes), 1))
    path = []
    for _ in range(MAX_DEPTH):
        hash_idx = (node % NUM_MINHASHES).astype(np.intp)
        node = mix64(node + np.take_along_axis(minhashes, hash_idx, axis=1))
        path.append(node)
    branches = np.zeros_like(node)
    for descendant in reversed(path[MIN_DEPTH:]):
        branches = (branches << _BRANCH_BITS) | (descendant >> (64 - _BRANCH_BITS))
    return path[MIN_DEPTH - 1], branches


def _shingle_chunk(shingle_words: int, chunk: pa.RecordBatch) -> dict:
    shingles, offsets = shingle_sets(chunk["text"], shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "shingles": to_list_array(shingles.view(np.int64), offsets),
    }


def _build_lsh_leaves(sketches: DataFrame, leaf_size: int) -> DataFrame:
    """Build all trees level by level: drop singletons, emit small nodes and split the rest."""
    members = sketches.selectExpr(
        "doc_id", "n_shingles", "inline(arrays_zip(nodes, turns)) AS (node, turns)"
    )
    leaves = []
    for _ in range(MIN_DEPTH, MAX_DEPTH):
        sizes = (
            members.groupBy("node")
            .agg(F.count("*").alias("company"))
            .filter("company > 1")
        )
        level = materialize(lookup(members.drop("company"), sizes, "node", "inner"))
        leaves.append(level.filter(f"company <= {leaf_size}"))
        members = level.filter(f"company > {leaf_size}").withColumns(
            {
                "node": xxhash64("node", col("turns") % (1 << _BRANCH_BITS)),
                "turns": shiftright("turns", _BRANCH_BITS),
            }
        )
    return union_all(*leaves, members).drop("turns")


def _merge_leaves_by_hub(leaves: DataFrame) -> DataFrame:
    """Merge leaves with the same ``hub``, the member with the largest sum of leaf sizes.

    A group of duplicates forms nearly the same leaf in every tree. Merging those leaves means the
    group is compared only once.
    """
    centrality = expr("sum(company) OVER (PARTITION BY doc_id)")
    members = materialize(leaves.withColumn("company", centrality))
    hubs = members.groupBy("node").agg(
        expr("min_by(doc_id, struct(-company, doc_id)) AS hub"),
        F.count("*").alias("members"),
    )
    candidates = lookup(members, hubs.filter("members > 1"), "node", "inner")
    return candidates.select("hub", "doc_id", "n_shingles").distinct()


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    members = materialize(connected_components(edges))
    min_ids = members.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(members, min_ids, "component").selectExpr(
        "node AS doc_id", "smallest"
    )
