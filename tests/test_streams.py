"""Tests that streams recover from a mid-batch failure without data loss or duplicates."""

import os

import pytest

from sitewatch.plans import gold
from sitewatch.streaming import jobs
from sitewatch.streaming.backfill import split_by_hash, split_by_runs
from tests.support.tables import assert_rows, failing_write


@pytest.fixture
def target(tangle):
    return tangle.warehouse(
        runs=tangle.runs, registry=tangle.registry, accepted_types=tangle.accepted_types
    )


@pytest.fixture
def interrupted(tmp_path):
    """Run a stream over two batches, failing one table's write in the second, then restart it."""

    def run_with_failure(warehouse, start_stream, batches, failing_table):
        landing_dir = str(tmp_path / "landing")
        first_df, second_df = batches
        first_df.write.parquet(f"{landing_dir}/first")
        start_stream(warehouse, landing_dir).awaitTermination()
        second_df.write.parquet(f"{landing_dir}/second")
        with failing_write(failing_table):
            start_stream(warehouse, landing_dir).awaitTermination()
        start_stream(warehouse, landing_dir).awaitTermination()

    return run_with_failure


def test_validation_with_runs_split_across_batches(
    target, interrupted, tangle, tangle_sql
):
    interrupted(
        target,
        jobs.validate_rows,
        split_by_hash(tangle.raw, "row_ord", 2),
        target.rejected,
    )
    assert_rows(target.bronze.read(), tangle_sql["bronze_load"])
    assert_rows(target.rejected.read(), tangle_sql["bronze_quarantine"])


def test_late_files_are_processed_regardless_of_age(
    target, tmp_path, tangle, tangle_sql
):
    recent_df, late_df = split_by_hash(tangle.raw, "row_ord", 2)
    recent_df.write.parquet(str(tmp_path / "recent"))
    jobs.merge_documents(target, str(tmp_path)).awaitTermination()
    late_df.write.parquet(str(tmp_path / "late"))
    for file in (tmp_path / "late").iterdir():
        os.utime(file, (1e9, 1e9))
    jobs.merge_documents(target, str(tmp_path)).awaitTermination()
    assert_rows(target.documents.read(), tangle_sql["silver_documents"])


def test_one_internal_alert_per_flagged_country_and_day(
    target, interrupted, tangle, tangle_sql
):
    interrupted(
        target,
        jobs.watch_countries,
        split_by_runs(tangle.raw, tangle.runs, 2),
        target.geo_alerts,
    )
    flagged = [
        (r["country"], r["detection_date"])
        for r in tangle_sql.rows("geo_risk")
        if r["is_flagged"]
    ]
    assert flagged
    assert_rows(target.geo_alerts.read().select("country", "detection_date"), flagged)


def test_redelivered_receipts_are_deduplicated(interrupted, tangle, tangle_sql):
    target = tangle.warehouse(bronze=tangle.bronze)
    gold.append_alerts(target)
    batches = map(tangle.receipts.where, ("receipt_id >= 100", "receipt_id < 150"))
    interrupted(target, jobs.track_receipts, batches, target.alerts)
    assert_rows(target.alerts.read(), tangle_sql["delivered_alerts"])


def test_early_receipt_is_buffered_until_its_alert_exists(tmp_path, tangle, tangle_sql):
    target = tangle.warehouse(bronze=tangle.bronze)
    tangle.receipts.filter("receipt_id >= 30").write.parquet(str(tmp_path / "early"))
    jobs.track_receipts(target, str(tmp_path), state_partitions=2).awaitTermination()
    gold.append_alerts(target)
    tangle.receipts.filter("receipt_id < 30").write.parquet(str(tmp_path / "late"))
    query = jobs.track_receipts(target, str(tmp_path))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert_rows(target.alerts.read(), tangle_sql["delivered_alerts"])
    assert (
        target.early_outcomes.read()
        .join(target.alerts.read(), "source_document_id")
        .isEmpty()
    )
