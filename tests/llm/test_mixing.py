import math
import re
from collections import Counter, defaultdict
from itertools import cycle
from unittest import mock

import pytest

from sitewatch.llm import mixing
from sitewatch.llm.queries import source_mix
from tests.llm.support import (
    documents,
    edge_case_rows,
    split_on_whitespace,
    read_table_rows,
)
from tests.support.tables import row_multiset

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, total_share):
    """Allocate words by weight, capping sources at twice their size and reallocating the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not over_cap:
            return dict.fromkeys(sizes, 0) | targets | capped
        capped |= over_cap


def assert_meets_targets(plan, weights, total_share):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, total_share).items():
        rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(math.floor(rate) <= row.copies <= math.ceil(rate) for row in rows)
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2 + 1e-6


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir):
    with mock.patch.object(
        mixing, "materialize", wraps=mixing.materialize
    ) as materialize_spy:
        result = source_mix(spark, sample_dir)
    for df in (result, *(call.args[0] for call in materialize_spy.call_args_list)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)

    docs, plan = read_table_rows(sample_dir, "documents"), result.collect()
    sizes = {row["doc_id"]: len(split_on_whitespace(row["text"])) for row in docs}
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(sizes.items())
    assert all(row.taken == row.size * row.copies for row in plan)
    sources = sorted({row["source"] for row in docs})
    assert_meets_targets(plan, dict(zip(sources, cycle((3, 1, 2)))), 1.5)


def test_deep_tree_with_edge_case_rows_is_independent_of_partitioning(spark):
    sources = cycle(["hot", "hot", "hot", "Z", "é", "𠀋", "￿", None])
    rows = [(n, "w " * (n * n % 17), None, next(sources)) for n in range(500)]
    docs = documents(
        spark,
        [*rows, *edge_case_rows()[:7], *edge_case_rows()[9:], (600, "", None, "blank")],
    )
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    sorted_sources = ["", "Z", "blank", "hot", "é", "￿", "𠀋", None]
    assert dict(weights.collect()) == dict(zip(sorted_sources, cycle((3, 1, 2))))

    mix_options = {"total_share": 1.3, "fan_in": 4}
    plan = mixing.plan_mix(docs, weights, **mix_options).collect()
    assert_meets_targets(plan, dict(weights.collect()), 1.3)
    copies = {(row.doc_id, row.source): row.copies for row in plan}
    expected = Counter(
        {
            row: count * copies[row[0], row[3]]
            for row, count in row_multiset(docs).items()
        }
    )
    assert (
        row_multiset(mixing.mix(docs.repartition(5), weights, **mix_options))
        == +expected
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'one' AS source", "1 + id % 2 * 19 AS n"
    )
    weights = spark.createDataFrame([("one", 1.0)], WEIGHTS_SCHEMA)
    plan = mixing.plan_mix(docs, weights, total_share=0.3, size="n")
    rates_by_size = dict(plan.groupBy("size").avg("copies").collect())
    assert rates_by_size == pytest.approx({1: 0.3, 20: 0.3}, abs=0.03)


def test_excludes_unweighted_sources_and_caps_oversampling(spark):
    docs = documents(
        spark, [(n, "a b", None, source) for n, source in enumerate("xyz")]
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    plan = mixing.plan_mix(docs, weights, total_share=9)
    assert dict(plan.select("source", "copies").collect()) == {"x": 2, "y": 0, "z": 0}
    assert mixing.mix(documents(spark, []), weights).count() == 0


def test_many_sources_meet_targets_without_single_partition_shuffle(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "format_string('%04d', id % 1000) AS source",
        "1 + id % 1000 AS n",
    )
    with mock.patch.object(
        mixing, "materialize", wraps=mixing.materialize
    ) as materialize_spy:
        weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
        plan = mixing.plan_mix(docs, weights, total_share=1.9, size="n")
    for df in (plan, *(call.args[0] for call in materialize_spy.call_args_list)):
        assert (
            "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()
        )
    expected_weights = dict(zip((f"{n:04}" for n in range(1000)), cycle((3, 1, 2))))
    assert_meets_targets(plan.collect(), expected_weights, 1.9)
