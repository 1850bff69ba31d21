"""Tests for the business rules, each using a few hand-written rows."""

from datetime import date

import pytest

from sitewatch import schemas
from sitewatch.operators import (
    alerts,
    compliance,
    lifecycle,
    matching,
    risk,
    validation,
    versions,
)
from tests.support.tables import assert_rows, frame, raw_rows, run

RUNS = [
    run("a", "2024-03-01", full=True),
    run("b", "2024-03-11"),
    run("c", "2024-03-30", full=True),
    run("d", "2024-03-31", full=True),
]


@pytest.fixture
def history(spark):
    """Return a factory for the raw and run log DataFrames.

    Each raw row is specified as a batch id and a dict of overrides to a valid default row.
    """

    def build_tables(*row_specs):
        overrides = (
            {"ingestion_batch_id": batch_id} | fields for batch_id, fields in row_specs
        )
        return frame(spark, schemas.RAW, raw_rows(*overrides)), frame(
            spark, schemas.RUNS, RUNS
        )

    return build_tables


def make_report(doc_ref="1", **overrides):
    return {"doc_ref": doc_ref, "document_type": "GMPNC"} | overrides


def test_rows_of_logged_runs_are_valid_or_rejected_with_all_reasons(history):
    tables = history(
        ("a", {"site_name": " ", "document_type": "", "last_updated_date": "pending"}),
        ("a", {"location_id": None, "country": None, "issue_date": ""}),
        ("a", {"inspection_end_date": None}),
        ("a", {"source": "mirror"}),
        ("unlogged", {}),
    )
    assert_rows(
        validation.valid_rows(*tables).select("row_ord", "last_updated_date"),
        [(1, None)],
    )
    assert_rows(
        validation.get_rejected_rows(*tables).select("row_ord", "rejection_reason"),
        [
            (2, "location_id country issue_date_invalid"),
            (3, "inspection_end_date_null"),
        ],
    )


def test_deduplication_prefers_latest_date_then_latest_run_then_first_row(history):
    tables = history(
        ("a", {}),
        ("b", {"site_name": "Winner"}),
        ("b", {}),
        ("c", {"last_updated_date": "2024-01-31"}),
        ("c", {"last_updated_date": None}),
        ("d", {"last_updated_date": "2025-01-01", "country": None}),
    )
    bronze = validation.valid_rows(*tables)
    assert_rows(
        versions.get_latest_documents(bronze).select("site_name"), [("Winner",)]
    )
    assert_rows(versions.get_latest_sites(bronze).select("site_name"), [("Winner",)])


def test_report_triggers_one_alert_only_if_it_becomes_latest_version(history):
    tables = history(
        ("a", make_report(site_name="As alerted")),
        ("b", make_report(site_name="Edited")),
        ("c", {"doc_ref": "1"}),
        ("a", {"doc_ref": "2"}),
        ("b", make_report("2", last_updated_date="2020-01-01")),
    )
    alerts_df = alerts.build_new_alerts(validation.valid_rows(*tables))
    assert_rows(
        alerts_df.select("source_document_id", "site_name"), [("1", "As alerted")]
    )


def test_report_is_resolved_only_when_missing_from_full_export(history):
    tables = history(
        ("a", make_report("returns")),
        ("d", make_report("returns")),
        ("a", make_report("rejected")),
        ("c", make_report("rejected", issue_date="pending")),
        ("b", make_report("retyped")),
        ("c", {"doc_ref": "retyped"}),
        ("d", {"doc_ref": "retyped"}),
    )
    episodes = lifecycle.find_episodes(*tables)
    assert_rows(
        episodes.select(
            "source_document_id", "detected_in_batch_id", "resolved_in_batch_id"
        ),
        [
            ("returns", "a", "c"),
            ("returns", "d", None),
            ("rejected", "a", "d"),
            ("retyped", "b", None),
        ],
    )


def test_empty_full_export_does_not_resolve_reports(history):
    assert_rows(
        lifecycle.find_episodes(*history(("a", make_report()))).select("resolved_at"),
        [(None,)],
    )


@pytest.mark.parametrize(
    ("third", "flagged"), [("c", [(date(2024, 3, 30),)]), ("d", [])]
)
def test_country_flag_requires_three_detections_within_thirty_days(
    history, third, flagged
):
    episodes = lifecycle.find_episodes(
        *history(*((batch_id, make_report(batch_id)) for batch_id in ("a", "b", third)))
    )
    counts = risk.flag_countries(risk.count_daily_detections(episodes))
    assert_rows(counts.filter("is_flagged").select("detection_date"), flagged)


def test_sites_match_by_id_then_name_and_compliance_keeps_all_registry_sites(spark):
    sites = spark.createDataFrame(
        [
            ("L1", "Other name", "Elsewhere"),
            ("L2", "Labs Acme Ltd", "Norland"),
            ("L3", "Acme Labs Ltd", "NORLAND"),
            ("L4", "", "Norland"),
        ],
        "location_id string, site_name string, country string",
    )
    registry = spark.createDataFrame(
        [
            ("R2", "L1", "Acme Labs Ltd", "Norland"),
            ("R10", "L1", "Acme Labs Ltd", "Norland"),
        ],
        "registry_site_id string, location_id string, canonical_name string, country string",
    )
    matched = matching.match_sites(sites, registry)
    assert_rows(
        matched.select("location_id", *schemas.MATCH),
        [
            ("L1", "R10", "exact", None),
            ("L2", "R10", "fuzzy", 95),
            ("L3", None, "unmatched", None),
            ("L4", None, "unmatched", None),
        ],
    )
    docs = [{"source_document_id": site, "location_id": site} for site in ("L1", "L3")]
    actual = compliance.site_compliance(
        registry, matched, frame(spark, schemas.DOCUMENT, docs)
    )
    assert_rows(
        actual.select("registry_site_id", "source_document_id"),
        [("R10", "L1"), ("R10", None), ("R2", None)],
    )


def test_site_score_decreases_as_ncr_history_worsens(spark):
    today = date(2025, 1, 1)
    old_date = date(2022, 1, 1)
    records_best_to_worst = [
        (0, 0, None, None),
        (0, 1, 30.0, old_date),
        (0, 1, 30.0, today),
        (0, 1, 400.0, today),
        (0, 2, 400.0, today),
        (1, 2, 400.0, today),
        (9, 9, 400.0, today),
    ]
    status_df = spark.createDataFrame(
        [
            (location_id, *record)
            for location_id, record in enumerate(records_best_to_worst)
        ],
        [
            "location_id",
            "active_ncr_count",
            "total_ncr_count",
            "avg_resolution_days",
            "last_ncr_date",
        ],
    )
    scored = risk.score_sites(status_df, today).orderBy("location_id").collect()
    scores = [site.score for site in scored]
    assert scores == sorted(set(scores), reverse=True)
    assert (scores[0], scores[-1]) == (100, 0)
    assert [
        site.severity_proxy for site in scored
    ] == "none low low medium medium high high".split()
