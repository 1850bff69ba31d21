"""Jobs produce the same tables regardless of how loads are batched, retried or interrupted."""

import pytest

from sitewatch import schemas
from sitewatch.operators import matching, versions
from sitewatch.operators.joins import union_all
from sitewatch.operators.runs import in_batches, find_latest_batch_id, split_into_loads
from sitewatch.operators.validation import valid_rows
from sitewatch.plans import bronze, full_run, gold, maintenance, monitoring, silver
from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import materialize
from tests.support.tables import assert_rows, failing_write, frame, raw_rows, run


def test_load_runs_filters_by_run_and_is_idempotent(warehouse, tangle, tangle_sql):
    batch_id, source = tangle.bronze.select("ingestion_batch_id", "source").first()
    bronze.load_runs(warehouse, [batch_id], "another source")
    assert warehouse.bronze.read().isEmpty()
    assert batch_id in bronze.get_pending_batch_ids(warehouse)

    bronze.load_runs(warehouse, [batch_id], source)
    assert_rows(
        warehouse.bronze.read().select("ingestion_batch_id").distinct(), [(batch_id,)]
    )
    assert batch_id not in bronze.get_pending_batch_ids(warehouse)

    bronze.load_runs(warehouse)
    assert_rows(warehouse.bronze.read(), tangle_sql["bronze_load"])
    assert_rows(warehouse.rejected.read(), tangle_sql["bronze_quarantine"])


def test_late_arriving_rows_make_run_pending_again(spark, tmp_path):
    runs = frame(spark, schemas.RUNS, [run("a", "2024-03-01")])
    warehouse = Warehouse(spark, tmp_path, runs=runs)
    bronze.load_runs(warehouse)
    for row in raw_rows({"source_file": "first"}, {"source_file": "second"}):
        assert bronze.get_pending_batch_ids(warehouse) == []
        warehouse.raw.append(frame(spark, schemas.RAW, [row]))
        assert bronze.get_pending_batch_ids(warehouse) == ["a"]
        bronze.load_runs(warehouse, ["a"])
    assert warehouse.bronze.read().count() == 2


def test_find_latest_batch_id_skips_empty_runs(spark):
    runs = frame(
        spark,
        schemas.RUNS,
        [run(str(day), f"2024-03-{day:02}") for day in range(1, 31)],
    )
    raw_df = frame(
        spark, schemas.RAW, raw_rows(*({"ingestion_batch_id": n} for n in ("9", "10")))
    )
    assert find_latest_batch_id(raw_df, runs) == "10"
    assert find_latest_batch_id(raw_df.limit(0), runs) is None


def test_replay_preserves_quarantined_audit_records(warehouse, tangle, tangle_sql):
    bronze.load_audit_records(warehouse, tangle.audit_records)
    with pytest.raises(ValueError, match="audit records"):
        maintenance.replay(warehouse)
    maintenance.replay(warehouse, tangle.audit_records)
    assert_rows(warehouse.rejected.read(), tangle_sql["multi_source_rejects"])


def test_merge_documents_is_order_independent_and_idempotent(
    warehouse, tangle, tangle_sql
):
    first, second, third = split_into_loads(tangle.runs, 3)
    for batch_ids in (third, first, second, first):
        silver.merge_documents(warehouse, tangle.bronze.filter(in_batches(batch_ids)))
    assert_rows(warehouse.documents.read(), tangle_sql["incremental_documents_merge"])


def test_incremental_load_writes_only_changed_rows(spark, tmp_path):
    runs = frame(spark, schemas.RUNS, [run("a", "2024-03-01"), run("b", "2024-04-01")])
    history = raw_rows(
        *({"doc_ref": str(n), "location_id": f"L{n}"} for n in range(50))
    )
    updated = {"ingestion_batch_id": "b", "last_updated_date": "2024-03-15"}
    stale = updated | {
        "doc_ref": "2",
        "location_id": "L2",
        "last_updated_date": "2020-01-01",
    }
    warehouse = Warehouse(spark, tmp_path, runs=runs)
    for rows in (history, raw_rows(updated, stale)):
        raw_df = frame(spark, schemas.RAW, rows)
        silver.merge_documents(warehouse, valid_rows(raw_df, runs))
        silver.merge_and_match_sites(warehouse, valid_rows(raw_df, runs))
        monitoring.log_events(warehouse, raw_df)
    for table in (warehouse.documents, warehouse.sites, warehouse.tracked):
        changes_df = spark.read.parquet(f"{table.path}/*/change=*")
        assert (changes_df.count(), table.read().count()) == (1, 50)


def test_incremental_alerts_are_idempotent_on_retry(warehouse, tangle, tangle_sql):
    first, second, third = split_into_loads(tangle.runs, 3)
    for batch_ids in (first, second, second, third, second):
        new_bronze = tangle.bronze.filter(in_batches(batch_ids))
        gold.append_alerts_of(warehouse, new_bronze)
        silver.merge_documents(warehouse, new_bronze)
    assert_rows(warehouse.alerts.read(), tangle_sql["gold_ncr_alerts"])


def test_event_log_is_consistent_across_loads_failures_and_retries(
    warehouse, tangle, tangle_sql
):
    first, second, third = (
        tangle.raw.filter(in_batches(ids)) for ids in split_into_loads(tangle.runs, 3)
    )
    monitoring.log_events(warehouse, first)
    with failing_write(warehouse.tracked):
        monitoring.log_events(warehouse, second)
    for raw_df in (second, second.union(third), second):
        monitoring.log_events(warehouse, raw_df)
    assert_rows(warehouse.events.read(), tangle_sql["ncr_event_log"])


def test_geo_risk_aggregates_same_day_runs_across_loads(spark, tmp_path):
    run_times = {"a": "2024-03-01", "b": "2024-03-30T00:00", "c": "2024-03-30T23:59"}
    runs = frame(
        spark, schemas.RUNS, [run(*run_args) for run_args in run_times.items()]
    )
    warehouse = Warehouse(spark, tmp_path, runs=runs)
    for batch_id in "abcb":
        detection = runs.filter(in_batches([batch_id])).selectExpr(
            "ingestion_batch_id AS event_id",
            "ingestion_batch_id AS detected_in_batch_id",
            "run_ts AS event_timestamp",
            "'ncr_detected' AS event_type",
            "'Norland' AS country",
        )
        warehouse.events.append(union_all(detection, frame(spark, schemas.EVENTS, [])))
        monitoring.update_geo_risk(warehouse, [batch_id])
    counts = warehouse.geo_risk.read().drop("country", "detection_date")
    assert_rows(counts, [(1, 1, False), (2, 3, True)])
    assert warehouse.geo_alerts.read().count() == 1


def test_receipts_merge_in_any_order_and_persist_across_runs(tangle, tangle_sql):
    warehouse = tangle.warehouse(bronze=tangle.bronze)
    gold.merge_receipts(warehouse, tangle.receipts.filter("receipt_id >= 100"))
    gold.append_alerts(warehouse)
    gold.merge_receipts(warehouse, tangle.receipts.filter("receipt_id < 150"))
    gold.append_alerts(warehouse)
    assert_rows(warehouse.alerts.read(), tangle_sql["delivered_alerts"])


def test_high_water_marks_persist_across_loads(tangle, tangle_sql):
    warehouse = tangle.warehouse(bronze=tangle.bronze)
    accepted_dfs = [
        bronze.advance_high_water_marks(warehouse, ids)
        for ids in split_into_loads(tangle.runs, 3)
    ]
    assert_rows(union_all(*accepted_dfs), tangle_sql["high_water_filter"])


def test_warehouse_rejects_unknown_table_names(spark, tmp_path):
    with pytest.raises(ValueError, match="regsitry"):
        Warehouse(spark, tmp_path, regsitry=spark.range(1))
