import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from sitewatch.operators import joins
from sitewatch.operators.joins import as_of_join, broadcast_if_small, fan_out, lookup
from sitewatch.operators.ranking import number_in_order
from tests.support.tables import assert_rows, row_multiset


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, "for null")])
def test_lookup_matches_null_keys_only_when_enabled(spark, match_nulls, found):
    facts = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    dimension = spark.createDataFrame(
        [("a", "for a"), (None, "for null")], "key string, value string"
    )
    joined = lookup(facts, dimension, "key", match_nulls=match_nulls)
    assert_rows(joined, [("a", "for a"), ("", None), (None, found)])


@pytest.fixture
def skewed_facts(spark, settings):
    """Return a fact table with one hot key and lower the AQE skew thresholds to suit its size."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "nullif(if(id % 9 > 0, 0, id), 9) AS key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_when_plain_join_does_not(skewed_facts, how):
    dimension = skewed_facts.groupBy("key").count()

    def get_aggregation_plan(joined):
        return final_plan(joined.groupBy("key").agg(F.max(struct(*joined.columns))))

    assert "skew=true" not in get_aggregation_plan(
        skewed_facts.join(dimension, "key", how)
    )
    assert "skew=true" in get_aggregation_plan(
        lookup(skewed_facts, dimension, "key", how)
    )


def test_chained_lookups_on_same_hot_key_both_use_skew_join(skewed_facts):
    by_key = skewed_facts.groupBy("key")
    joined = lookup(
        lookup(skewed_facts, by_key.count(), "key"), by_key.max("id"), "key"
    )
    assert final_plan(joined).count("skew=true") == 2


def test_fan_out_distributes_hot_key_and_preserves_all_pairs(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 40 END AS key"
    left = spark.range(300).selectExpr(key_expr, "id % 290 AS a")
    right = spark.range(240).selectExpr(key_expr, "id AS b")
    left = left.union(spark.range(100).selectExpr("-1 AS hot_without_partners", "id"))
    joined = fan_out(left, right, "key", tile_rows=10)
    assert row_multiset(joined) == row_multiset(left.join(right, "key"))
    partition_counts = (
        joined.filter("key = 0").groupBy(spark_partition_id()).count().collect()
    )
    assert max(count for _, count in partition_counts) < 100 * 80 / 2


@pytest.mark.parametrize(
    ("forward", "found"), [(False, [None, 2, 2, 5, 5]), (True, [2, 5, 5, None, None])]
)
def test_as_of_join_is_inclusive_backward_and_exclusive_forward(spark, forward, found):
    days = [date(2024, 1, n) for n in (1, 2, 3, 5, 9)]
    facts = spark.createDataFrame(
        [*(("a", day) for day in days * 2), ("b", days[2])], ["key", "day"]
    )
    versions = spark.createDataFrame(
        [("a", date(2024, 1, n), n) for n in (2, 5)], ["key", "day", "n"]
    )
    expected = [("a", day, n) for day, n in zip(days, found)] * 2 + [
        ("b", days[2], None)
    ]
    assert_rows(as_of_join(facts, versions, "key", "day", forward), expected)


def test_row_numbers_for_hot_key_continue_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(5)
    rows = [
        (
            rng.choice("hhhhhhabcxyz"),
            date(2024, 1, 1) + timedelta(rng.randrange(4) * 3),
            n % 70,
        )
        for n in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(row for row in rows if row[0] == key)
        expected += [
            (*row, n + 1, group[n - 1][1] if n else None) for n, row in enumerate(group)
        ]
    df = spark.createDataFrame(rows, ["key", "day", "item"])
    assert_rows(number_in_order(df, "key", ["day", "item"]), expected)


def test_touched_by_broadcasts_only_small_loads(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = spark.range(100)
    updates_df = spark.range(95, 105).union(spark.range(95, 97))
    for limit, strategy in (
        (joins.MAX_BROADCAST_BYTES, "BroadcastHashJoin"),
        (9, "SortMergeJoin"),
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        affected_df = joins.touched_by(target_df, updates_df, "id")
        assert row_multiset(affected_df) == row_multiset(spark.range(95, 100))
        assert strategy in final_plan(affected_df)


def test_broadcast_hint_depends_on_size_upper_bound(spark):
    def has_broadcast_hint(max_rows):
        df = broadcast_if_small(spark.range(5), spark.range(max_rows))
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(100)
    assert not has_broadcast_hint(10**12)


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(1, 5000), (joins.SIEVE_WORDS, 300)]
)
def test_filter_by_keys_prefilters_facts_before_join(
    spark, monkeypatch, words, most_shuffled
):
    shuffled_counts = []

    def lookup_spy(facts, *args):
        shuffled_counts.append(facts.count())
        return lookup(facts, *args)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    monkeypatch.setattr(joins, "SIFTED_FROM_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    facts = spark.range(5000).selectExpr("id", "string(nullif(id DIV 2, 0)) AS key")
    keys_df = facts.filter("id % 40 = 0").select("key")
    expected = [(n, str(n // 2)) for n in range(2, 5000) if n % 40 < 2]
    assert_rows(joins.filter_by_keys(facts, keys_df, "key"), expected)
    assert shuffled_counts[0] <= most_shuffled
