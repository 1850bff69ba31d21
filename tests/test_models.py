import random
from datetime import UTC, datetime
from statistics import fmean
from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from sitewatch.models.site_risk import SITE_RISK_CLASSIFIER, forecast_risk
from sitewatch.models.training import Classifier
from sitewatch.operators import alternatives
from sitewatch.operators.alternatives import select_top_alternatives
from sitewatch.queries import clients, linkage, monitoring
from sitewatch.queries.layers import Layers
from tests.support.brute_force import area_under_curve
from tests.support.tables import assert_rows, row_multiset, raw_rows, run, write_inputs


def test_risk_forecast_auc_is_comparable_to_ncr_count_baseline(
    spark, sample_dir, sample_sql
):
    features = sample_sql.rows("ncr_risk_features")
    holdout = [row for row in features if row["months_back"] == 6]
    forecast = monitoring.ncr_risk_model(spark, sample_dir).collect()
    assert sorted(row[:3] for row in forecast) == sorted(
        (row["months_back"], row["location_id"], row["label"])
        for row in features
        if row["months_back"] <= 6
    )
    site_probs = {
        row.location_id: row.probability for row in forecast if row.months_back == 6
    }
    labels = [row["label"] for row in holdout]
    model_auc = area_under_curve(
        labels, [site_probs[row["location_id"]] for row in holdout]
    )
    assert (
        model_auc
        >= area_under_curve(labels, [row["total_ncr_count"] for row in holdout]) - 0.03
    )
    base_rate = fmean(row["label"] for row in features if row["months_back"] > 6)
    assert fmean(site_probs.values()) == pytest.approx(base_rate, abs=0.1)


def test_risk_model_learns_synthetic_country_effect(spark, tmp_path):
    rng = random.Random(2)
    runs = [
        run(f"{year}-{month}", f"{year}-{month}-15")
        for year in (2022, 2023, 2024)
        for month in ("02", "08")
    ]
    runs.append(run("empty", "2024-12-31"))
    overrides = []
    for batch in runs[:-1]:
        for i, country in enumerate(["Riskland", "Norland", "NORLAND", ""] * 40):
            is_ncr = rng.random() < (0.5 if country == "Riskland" else 0.02)
            overrides.append(
                {
                    "ingestion_batch_id": batch["ingestion_batch_id"],
                    "doc_ref": str(len(overrides)),
                    "document_type": "GMPNC" if is_ncr else "GMPC",
                    "location_id": f"L{i}" if i else None,
                    "country": country,
                    "inspection_end_date": rng.choice(["2021-01-01", "2099-01-01"]),
                    "last_updated_date": None,
                }
            )
    input_dir = write_inputs(
        tmp_path, raw_exports=raw_rows(*overrides), ingest_runs=runs
    )
    holdout = monitoring.ncr_risk_model(spark, input_dir).filter("months_back = 6")
    assert (
        area_under_curve(*zip(*holdout.select("label", "probability").collect())) > 0.8
    )


def test_risk_model_is_saved_and_evaluated_without_label_leakage(
    spark, warehouse, tangle_sql
):
    features = spark.createDataFrame(tangle_sql["ncr_risk_features"])
    flipped = features.withColumn(
        "label", expr("if(months_back = 6, 1 - label, label)")
    )
    forecast = row_multiset(forecast_risk(warehouse, features).drop("label"))
    assert row_multiset(forecast_risk(warehouse, flipped).drop("label")) == forecast

    first, second = warehouse.model_reports.read().orderBy("path").collect()
    assert first.auc + second.auc == pytest.approx(1)
    reloaded = SITE_RISK_CLASSIFIER.predict(
        PipelineModel.load(first.path), features.filter("months_back <= 6")
    )
    assert (
        row_multiset(reloaded.select("months_back", "location_id", "probability"))
        == forecast
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.49, 0.51), ([0] * 30, 0, 0.1), ([1] * 30, 0.9, 1)],
)
def test_fit_handles_empty_and_single_class_training_data(spark, labels, low, high):
    classifier = Classifier(
        "test", {"size": "x"}, baseline="x", categories=("country",)
    )
    schema = "label int, x double, country string"
    model, _ = classifier.fit(
        spark.createDataFrame([(label, 0.5, "seen") for label in labels], schema)
    )
    df = spark.createDataFrame(
        [(None, 0.5, country) for country in ("seen", "unseen", None)], schema
    )
    assert all(
        low < row.probability < high for row in classifier.predict(model, df).collect()
    )


def test_match_model_distinguishes_same_name_sites_by_address(spark, tmp_path):
    registry, reviews = [], []
    for i in range(120):
        name = ["Acme Labs", "Acme Labs", "Zeta 𠀋", "", None][i % 5]
        is_same_site = i % 2 == 0
        other_address = [None, "900 Dock Lane"][i % 4 // 2]
        registry.append(
            {
                "registry_site_id": f"R{i}",
                "canonical_name": name,
                "canonical_address": f"Mill Way {i}",
            }
        )
        reviews.append(
            {
                "review_id": i,
                "location_id": f"L{i}",
                "registry_site_id": f"R{i}",
                "site_name": name,
                "address_1": f"{i} MILL WAY" if is_same_site else other_address,
                "decision": "merge" if is_same_site else "link",
                "decided_at": datetime(2024 if i < 40 else 2022, 1, 1, tzinfo=UTC),
            }
        )
    input_dir = write_inputs(
        tmp_path, site_registry=registry, match_reviews=reviews + reviews[:5]
    )
    predictions = linkage.match_model(spark, input_dir).collect()
    assert len(predictions) == 40
    assert all((row.probability > 0.5) == row.label for row in predictions)


def test_ranking_model_beats_baseline_on_holdout_offers(spark, sample_dir):
    warehouse = Layers(spark, sample_dir).warehouse()
    with mock.patch.object(Layers, "warehouse", return_value=warehouse):
        clients.supplier_ranking_model(spark, sample_dir)
    report = warehouse.model_reports.read().first()
    assert report.held_out_rows > 100
    assert report.auc > max(report.baseline_auc, 0.6)


def test_ranking_model_learns_synthetic_preference_that_contradicts_baseline(
    spark, tmp_path
):
    """Clients prefer sites in the blocked site's country over foreign ones matching more scopes."""
    sites = {f"abroad{n}": ("Sudia", ["a", "b"]) for n in range(8)}
    sites |= {f"home{n}": ("Norland", ["a"]) for n in (1, 2)} | {
        "L1": ("Norland", ["a", "b"])
    }
    sites |= {"past_home": ("Norland", ["c"]), "past_abroad": ("Sudia", ["c"])}
    doc_types = {"L1": "GMPNC"}
    input_dir = write_inputs(
        tmp_path,
        ingest_runs=[run("a", "2024-03-01")],
        raw_exports=raw_rows(
            *(
                dict(doc_ref=s, location_id=s, document_type=doc_types.get(s, "GMPC"))
                for s in sites
            )
        ),
        site_registry=[
            {
                "registry_site_id": s,
                "location_id": s,
                "country": c,
                "region": "N",
                "scopes": scopes,
            }
            for s, (c, scopes) in sites.items()
        ],
        client_accounts=[{"client_id": 1, "regions": ["N"]}],
        client_sites=[{"client_id": 1, "location_id": "L1"}],
        recommendation_outcomes=[
            {
                "offer_id": n,
                "location_id": "L1",
                "alternative_location_id": ("past_home", "past_abroad")[n % 2],
                "taken_up": (n % 2 == 0) != (n % 7 == 0),
                "offered_at": datetime(2022 + n // 300, 1, 1, tzinfo=UTC),
            }
            for n in range(400)
        ],
    )
    ranked = (
        clients.supplier_ranking_model(spark, input_dir)
        .orderBy("alternative_rank")
        .collect()
    )
    ranked_ids = [row.alternative_location_id for row in ranked]
    assert ranked_ids == ["home1", "home2", "abroad0", "abroad1", "abroad2"]


@pytest.mark.parametrize("pairs_per_subset", [0, alternatives.PAIRS_PER_SUBSET])
def test_hot_subsets_of_long_scope_lists_drop_no_candidates(
    spark, monkeypatch, pairs_per_subset
):
    monkeypatch.setattr(alternatives, "PAIRS_PER_SUBSET", pairs_per_subset)
    rng = random.Random(2)

    def sample_scopes():
        rare_scopes = rng.sample("abcdefghijklm", rng.choice([0, 0, 11]))
        return sorted(rare_scopes + rng.sample("vwxyz", 3))

    requirements = [(n, "N", rng.choice([0, 6]), sample_scopes()) for n in range(40)]
    offers = [
        (n, "N", sample_scopes(), rng.choice([3, 9, 2**31 - 1])) for n in range(120)
    ]
    expected = []
    for client_id, _, grace_months, required in requirements:
        eligible = [
            (-len({*required} & {*offered}), n)
            for n, _, offered, months_clear in offers
            if months_clear >= grace_months
        ]
        expected += [
            (client_id, n, -neg_overlap) for neg_overlap, n in sorted(eligible)[:3]
        ]

    actual = alternatives.select_top_candidates(
        spark.createDataFrame(
            requirements, ["client_id", "region", "grace_months", "scopes"]
        ),
        spark.createDataFrame(offers, ["id", "region", "offered", "months_clear"]),
        "id",
        "shared_scopes DESC",
        3,
    )
    assert_rows(actual.select("client_id", "id", "shared_scopes"), expected)


def test_many_medium_sized_subsets_avoid_all_pairs_join(spark):
    base_df = spark.range(20 * 250).selectExpr("id", "string(id % 20) AS region")
    requirements = base_df.selectExpr(
        "id AS client_id",
        "region",
        "0 AS grace_months",
        "array('a', 'b' || id) AS scopes",
    )
    offers = base_df.selectExpr(
        "*", "array('a') AS offered", f"{2**31 - 1} AS months_clear"
    )
    with mock.patch.object(
        alternatives, "fan_out", wraps=alternatives.fan_out
    ) as fan_out_spy:
        actual = alternatives.select_top_candidates(
            requirements, offers, "id", "shared_scopes DESC", 1
        )
    assert_rows(
        actual.select("client_id", "id"), [(n, n % 20) for n in range(20 * 250)]
    )
    left, right, join_key = fan_out_spy.call_args.args
    assert left.join(right, join_key).count() <= 2 * base_df.count()
