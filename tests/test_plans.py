"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from sitewatch.queries import catalogue
from sitewatch.queries.layers import Layers

LAZY_QUERIES = [
    "check_not_null",
    "check_unique",
    "client_dashboard",
    "geo_risk",
    "ingest_counts",
    "match_exact",
    "ncr_update_detect",
    "snapshot_diff",
    "source_metadata",
    "team_alert_digest",
    "unknown_type_monitor",
]


@pytest.fixture
def plan(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_relational_queries_have_no_cross_joins_or_python_udfs(
    spark, sample_dir, plan, name
):
    plan_text = plan(catalogue.all_queries()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_text)


def test_validation_needs_no_shuffle(spark, sample_dir, plan):
    layers = Layers(spark, sample_dir)
    assert "Exchange hashpartitioning" not in plan(layers.bronze) + plan(
        layers.rejected
    )
    assert "IsNotNull(location_id)" in plan(layers.bronze).partition("PushedFilters")[2]


def test_deduplication_prunes_rows_and_columns_before_shuffle(spark, sample_dir, plan):
    plan_text = plan(Layers(spark, sample_dir).site_names)
    before_shuffle = plan_text.split("Exchange hashpartitioning")[1:]
    assert len(before_shuffle) == 1
    assert re.search("WindowGroupLimit .* Partial", before_shuffle[0])
    assert "address_1" not in before_shuffle[0]


def test_ncr_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    assert "EqualTo(document_type,GMPNC)" in plan(Layers(spark, sample_dir).episodes)


@pytest.mark.parametrize(
    ("layer", "scans", "shuffles"),
    [("documents", 1, 1), ("alerts", 2, 5), ("episodes", 3, 7)],
)
def test_scan_and_shuffle_counts_when_only_run_log_is_broadcast(
    spark, sample_dir, settings, plan, layer, scans, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    layers = Layers(spark, sample_dir)
    layers.runs = layers.runs.hint("broadcast")
    plan_text = plan(getattr(layers, layer))
    assert plan_text.count("raw_exports.parquet") <= scans
    assert plan_text.count("Exchange hashpartitioning") <= shuffles


def test_dates_are_parsed_once_and_reused_by_derived_layers(spark, sample_dir, plan):
    layers = Layers(spark, sample_dir)
    assert plan(layers.bronze).count("try_cast(issue_date") == 1
    layers.validate_once()
    assert "raw_exports" not in plan(layers.alerts) + plan(layers.documents) + plan(
        layers.site_names
    )


@pytest.mark.parametrize("layer", ["bronze", "rejected", "sites", "alerts", "episodes"])
def test_codegen_methods_stay_within_jit_size_limit(
    spark, sample_dir, settings, capsys, layer
):
    settings({"spark.sql.adaptive.enabled": "false"})
    getattr(Layers(spark, sample_dir), layer).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("layer", ["alerts", "episodes"])
def test_large_history_is_prefiltered_before_shuffle(
    spark, tangle_dir, monkeypatch, plan, layer
):
    baseline_df = getattr(Layers(spark, tangle_dir), layer)
    monkeypatch.setattr("sitewatch.operators.joins.SIFTED_FROM_BYTES", 0)
    prefiltered_df = getattr(Layers(spark, tangle_dir), layer)
    assert re.search("BroadcastHashJoin .*_word.* LeftSemi", plan(prefiltered_df))
    assert sorted(prefiltered_df.collect(), key=repr) == sorted(
        baseline_df.collect(), key=repr
    )
