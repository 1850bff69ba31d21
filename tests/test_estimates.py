"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from sitewatch.operators.profiling import profile_distinct_counts
from sitewatch.queries import quality
from tests.support.tables import row_multiset, raw_rows, write_inputs

DISTINCT_VALUES = {"doc_ref": 30_000, "location_id": 4_000, "organisation_id": 300}


@pytest.fixture(params=["sample", "tangle"])
def data(request):
    return tuple(
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "sql")
    )


def assert_distinct_profile(profile, rows):
    groups = defaultdict(list)
    for row in rows:
        groups["country", row["country"]].append(row)
        groups["all", None].append(row)
    actual = {(grain, country): counts for grain, country, *counts in profile.collect()}
    assert actual.keys() == groups.keys()
    for key, (row_count, *estimates) in actual.items():
        assert row_count == len(groups[key])
        for estimate, column in zip(
            estimates, ("doc_ref", "location_id", "organisation_id")
        ):
            exact_count = len({row.get(column) for row in groups[key]} - {None})
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_distinct_counts_are_within_tolerance(spark, data):
    input_dir, sql = data
    assert_distinct_profile(
        quality.approx_distinct_profile(spark, input_dir), sql.rows("raw_exports")
    )


def test_distinct_counts_are_within_tolerance_above_sketch_size(spark, tmp_path):
    rows = raw_rows(
        *({"doc_ref": str(n // 2), "country": "abc"[n % 3]} for n in range(120_000))
    )
    profile = quality.approx_distinct_profile(
        spark, write_inputs(tmp_path, raw_exports=rows)
    )
    assert_distinct_profile(profile, rows)


def test_estimates_are_unaffected_by_duplicates_or_repartitioning(spark):
    exprs = (
        f"string(id % {cardinality}) AS {name}"
        for name, cardinality in DISTINCT_VALUES.items()
    )
    raw_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'Norland' AS country", *exprs
    )
    expected = row_multiset(profile_distinct_counts(raw_df).drop("raw_rows"))
    for variant_df in (raw_df.union(raw_df), raw_df.repartition(7)):
        assert (
            row_multiset(profile_distinct_counts(variant_df).drop("raw_rows"))
            == expected
        )


def test_delay_percentiles_are_within_one_percent_rank_error(spark, data):
    input_dir, sql = data
    ingest_dates = defaultdict(list)
    delays = defaultdict(list)
    for row in sql.rows("bronze_load"):
        ingest_dates[row["doc_ref"]].append(row["ingested_at"].date())
    for row in sql.rows("silver_documents"):
        delay = min(ingest_dates[row["source_document_id"]]) - row["issue_date"]
        delays[row["document_type"]].append(delay.days)

    actual = quality.approx_detection_delay(spark, input_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        doc_type: len(days) for doc_type, days in delays.items()
    }
    for doc_type, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in sorted(delays[doc_type])[max(min_rank - 1, 0) : max_rank]
