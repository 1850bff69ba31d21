import numpy as np
import pyarrow as pa
import pytest

from sitewatch.llm import near_duplicates as dedup
from sitewatch.llm.queries import near_duplicate_groups
from tests.llm.support import (
    documents,
    duplicate_groups,
    replace_words,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support.tables import assert_rows


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = duplicate_groups(rows, 85)
    assert sum(is_kept for *_, is_kept in expected) < len({text for _, text in rows})
    assert_rows(near_duplicate_groups(spark, sample_dir), expected)


def test_groups_transitively_at_inclusive_threshold_and_keeps_edge_case_rows(spark):
    words = random_text(1, 140).split()
    rows = [
        *(
            (n, " ".join(words[: num_shingles + 4]))
            for n, num_shingles in enumerate((125, 100, 80, 63))
        ),
        (4, "Two  WORDS"),
        (5, "two\nwords"),
        (6, "two words more"),
        (7, ""),
        *edge_case_rows(),
    ]
    expected = duplicate_groups(rows, 80)
    assert [row[2] for row in expected[:8]] == [0, 0, 0, 3, 4, 4, 6, 7]
    assert_rows(dedup.near_duplicates(documents(spark, rows)), expected)


def test_oversized_buckets_lose_no_matches(spark):
    base_text = random_text(2, 200)
    passage = random_text(3, 120)
    variants = [replace_words(base_text, n, 1 + n % 6) for n in range(90)]
    texts = [
        *variants,
        *(replace_words(text, 500 + n, 1) for n, text in enumerate(variants[::2])),
        *(f"{passage} {random_text(900 + n, 25)}" for n in range(40)),
        *[passage] * 70,
    ]
    rows = list(enumerate(texts))
    expected = duplicate_groups(rows, 85)
    assert 20 < len({row[2] for row in expected}) < 150
    actual = dedup.near_duplicates(
        documents(spark, rows), 0.85, leaf_size=4, block_sets=12
    )
    assert_rows(actual, expected)


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    docs = documents(spark, [])
    deduplicated = dedup.drop_near_duplicates(docs)
    assert (deduplicated.columns, deduplicated.count()) == (docs.columns, 0)


def test_max_depth_collision_rate_at_threshold_matches_target_recall():
    longer = [random_text(seed, 104) for seed in range(600)]
    shorter = [" ".join(text.split()[:84]) for text in longer]
    num_trees = dedup.min_trees_for_recall(0.8, recall=0.9)
    paths = []
    for texts in (longer, shorter):
        sketch = dedup._compute_sketches(
            5, num_trees, pa.record_batch({"doc_id": range(600), "text": texts})
        )
        paths.append(
            np.array([sketch["nodes"].to_pylist(), sketch["turns"].to_pylist()])
        )
    assert 0.87 < (paths[0] == paths[1]).all(axis=0).any(axis=1).mean() < 0.97


@pytest.mark.parametrize(("threshold", "recall"), [(0, 0.9), (0.8, 1), (0.1, 0.9999)])
def test_rejects_infeasible_threshold_and_recall(threshold, recall):
    with pytest.raises(ValueError):
        dedup.min_trees_for_recall(threshold, recall)
