from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sitewatch.llm import neighbours, pivot_files
from sitewatch.llm.arrays import matrix_to_list_array
from sitewatch.llm.queries import embedding_neighbours
from tests.llm.support import read_table_rows
from tests.support.tables import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), EMBEDDINGS_SCHEMA).coalesce(2)
    return df.selectExpr("*", "0 AS vector", "0 AS cell", "0 AS prefix", "0 AS score")


def distance(vectors, a, b):
    return round(float(np.sqrt(((np.array(vectors[a]) - vectors[b]) ** 2).sum())), 9)


def brute_force_neighbours(vectors, query_ids, k=10):
    for query_id in query_ids:
        candidates = sorted(
            (distance(vectors, query_id, n), n) for n in vectors if n != query_id
        )
        yield from (
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(candidates[:k], 1)
        )


def recall(actual, vectors, query_ids):
    expected = list(brute_force_neighbours(vectors, query_ids))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert all(
        round(row.score, 9) == distance(vectors, row.query_id, row.vec_id)
        for row in actual
    )
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_inverted_file_footrule_distances_match_reference():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 4))
    pivots = rng.normal(size=(12, 4))
    prefixes = pivot_files.nearest_pivots(vectors, pivots, 5)
    entries = {"cell": [0] * 30, "segment": [0] * 30, "vec_id": range(30)}
    entries |= {
        "vector": matrix_to_list_array(vectors),
        "prefix": matrix_to_list_array(prefixes),
    }
    (segment,) = pivot_files.build_segment(12, pa.table(entries)).to_pylist()
    distances = np.linalg.norm(vectors[:, None] - pivots, axis=2)
    ranks = np.minimum(distances.argsort().argsort(), 5)
    expected = np.abs(ranks[:7, None] - ranks).sum(axis=2)
    assert (pivot_files.footrule_distances(segment, prefixes[:7]) == expected).all()


def test_sample_meets_target_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    actual = embedding_neighbours(spark, sample_dir).collect()
    assert recall(actual, vectors, [n for n in vectors if n % 100 == 0]) >= 0.9


def test_clustered_vectors_meet_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(30, 16)), 50, axis=0) + rng.normal(
        0, 0.3, (1500, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = neighbours.build_index(df, pivot_count=64, prefix_length=24)
    assert index.probes <= 8 and index.measured_recall >= 0.98
    actual = neighbours.nearest_neighbours(
        index, df.filter("vec_id % 25 = 0")
    ).collect()
    assert recall(actual, vectors, range(0, 1500, 25)) >= 0.95


def test_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    vectors = {n: [1.0, 1.0] for n in range(40)} | {
        -5: [3.0, 1.0],
        50: [1.0, 3.0],
        51: [9.0, 9.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (50, vectors[50]),
        *enumerate(invalid, 100),
        (None, [1.0, 1.0]),
    ]
    rows = embeddings(spark, rows)
    index = neighbours.build_index(rows, segment_vectors=2)
    assert max(index.cell_segments) >= 20
    actual = neighbours.nearest_neighbours(replace(index, probes=1, radius=0), rows)
    assert_rows(actual, list(brute_force_neighbours(vectors, vectors)))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, size):
    vectors = {n: [n + 1.0] for n in range(size)}
    df = embeddings(spark, vectors.items())
    actual = neighbours.nearest_neighbours(neighbours.build_index(df), df)
    assert_rows(actual, list(brute_force_neighbours(vectors, vectors)))


def test_duplicate_vectors_yield_distinct_pivots_and_preserve_recall(spark):
    points = np.random.default_rng(3).normal(size=(600, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = neighbours.build_index(df, pivot_count=32, prefix_length=12)
    assert len(np.unique(index.pivots, axis=0)) == 32
    actual = neighbours.nearest_neighbours(
        index, df.filter("vec_id % 20 = 0")
    ).collect()
    assert recall(actual, vectors, range(0, 600, 20)) >= 0.95
