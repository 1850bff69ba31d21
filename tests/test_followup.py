"""Test non-compliance report follow-up on small synthetic scenarios with hand-written results."""

from dataclasses import asdict
from datetime import UTC, datetime

import pytest

from sitewatch import schemas
from sitewatch.operators.runs import split_into_loads
from sitewatch.plans import full_run, ingest, monitoring
from sitewatch.plans.warehouse import Warehouse
from sitewatch.queries import clients, streams
from sitewatch.session import materialize
from sitewatch.sources.specs import SourceSpec
from tests.support.tables import (
    assert_rows,
    failing_write,
    frame,
    raw_rows,
    run,
    write_inputs,
)
from tests.support.workbooks import xlsx

SPEC = SourceSpec("regulator", "*", 1, {name: name for name in schemas.EXPORT_FIELDS})
CLIENT = {
    "client_sites": [{"client_id": 7, "location_id": "L1"}],
    "client_accounts": [{"client_id": 7, "channels": ["push"]}],
}


def month_start(month):
    return datetime(2024, month, 1, tzinfo=UTC)


def make_report(doc_ref, batch_id="a", **overrides):
    return {
        "doc_ref": doc_ref,
        "document_type": "GMPNC",
        "ingestion_batch_id": batch_id,
    } | overrides


def make_certificate(doc_ref, batch_id="a", **overrides):
    return make_report(doc_ref, batch_id, document_type="GMPC", **overrides)


def make_workbook(*overrides):
    rows = (
        [row.get(name) for name in schemas.EXPORT_FIELDS]
        for row in raw_rows(*overrides)
    )
    return xlsx(dict(enumerate([schemas.EXPORT_FIELDS, *rows], 1)))


@pytest.fixture
def audience(spark):
    return monitoring.Audience(
        frame(spark, schemas.CLIENT_SITES, CLIENT["client_sites"]),
        frame(spark, schemas.CLIENT_ACCOUNTS, CLIENT["client_accounts"]),
    )


def client_notifications(warehouse):
    notifications = warehouse.outbox.read().filter("recipient_id = '7'")
    return notifications.select(
        "source_document_id", "detected_in_batch_id", "event_type"
    )


def test_one_sent_receipt_also_releases_resolution_and_redetection(spark, tmp_path):
    reports = (
        make_report(doc_ref, batch_id)
        for doc_ref in ("heard", "unheard")
        for batch_id in "ac"
    )
    receipts = [("heard", "sent"), ("heard", "failed"), ("unheard", "failed")]
    input_dir = write_inputs(
        tmp_path,
        ingest_runs=[
            run(batch_id, f"2024-0{3 + n}-01", full=True)
            for n, batch_id in enumerate("abc")
        ],
        raw_exports=raw_rows(*reports, make_certificate("other", "b")),
        delivery_receipts=[
            dict(
                receipt_id=n,
                source_document_id=ref,
                status=status,
                received_at=month_start(3),
            )
            for n, (ref, status) in enumerate(receipts)
        ],
        **CLIENT,
    )
    result = clients.notification_release(spark, input_dir).filter(
        "stage = 2 OR NOT is_released"
    )
    lifecycle_events = ("ncr_detected", "ncr_resolved", "ncr_detected")
    expected = [
        (ref, event, ref == "heard")
        for ref in ("heard", "unheard")
        for event in lifecycle_events
    ]
    assert_rows(
        result.select("source_document_id", "event_type", "is_released"), expected
    )


def test_resolution_notice_includes_site_status_and_is_emitted_once(spark, tmp_path):
    later_issue_date = {"issue_date": "2024-03-20"}
    input_dir = write_inputs(
        tmp_path,
        ingest_runs=[
            run("a", "2024-03-01"),
            run("b", "2024-04-01"),
            run("c", "2024-05-01", True),
        ],
        raw_exports=raw_rows(
            make_report("old"),
            make_report("recent", **later_issue_date),
            *(
                make_certificate("new", batch_id, **later_issue_date)
                for batch_id in "bc"
            ),
        ),
        **CLIENT,
    )
    notices = clients.ncr_resolution_followup(spark, input_dir).filter(
        "recipient_id = '7'"
    )
    columns = (
        "source_document_id",
        "resolved_at",
        "resolved_by",
        "active_ncr_count",
        "site_status",
    )
    expected = [
        ("old", month_start(4), "certificate", 1, "non_compliant"),
        ("recent", month_start(5), "absence", 0, "compliant"),
    ]
    assert_rows(notices.select(*columns), expected)


def test_repaired_snapshot_requires_new_batch_id_and_counts_as_full(
    spark, tmp_path, audience
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    export_dir = tmp_path / "in"
    export_dir.mkdir()

    def load_and_notify(batch_id, month, **files):
        for name, content in files.items():
            (export_dir / name).write_bytes(content)
        options = {
            "batch_id": batch_id,
            "run_ts": month_start(month),
            "is_full_snapshot": True,
        }
        ingest.ingest_export(warehouse, "regulator", str(export_dir), [SPEC], **options)
        monitoring.monitor_new_runs(warehouse, audience)

    load_and_notify("a", 3, first=make_workbook(make_report("withdrawn")))
    intact_workbook = make_workbook(make_report("in the cut file"))
    load_and_notify(
        "b",
        4,
        first=make_workbook(make_certificate("other")),
        second=intact_workbook[:99],
    )
    with pytest.raises(ValueError, match="new batch id"):
        load_and_notify("b", 4, second=intact_workbook)
    assert warehouse.raw.read().count() == 2

    load_and_notify("c", 5)
    expected = [
        ("withdrawn", "a", "ncr_detected"),
        ("withdrawn", "c", "ncr_resolved"),
        ("in the cut file", "c", "ncr_detected"),
    ]
    assert_rows(client_notifications(warehouse), expected)


def test_runs_with_late_arriving_rows_are_reprocessed(spark, tmp_path, audience):
    runs = frame(
        spark, schemas.RUNS, [run("a", "2024-03-01"), run("b", "2024-04-01", full=True)]
    )
    warehouse = Warehouse(spark, tmp_path, runs=runs)
    rows = raw_rows(
        make_certificate("other"),
        make_report("mended", "b", country=None),
        make_certificate("retyped", "b"),
        make_report("short-lived"),
        make_report("mended", "b"),
        make_report("retyped", "b", last_updated_date="2024-03-15"),
    )
    for chunk in (rows[:3], rows[3:]):
        warehouse.raw.append(frame(spark, schemas.RAW, chunk))
        full_run.publish_and_notify(warehouse, audience)

    detected = [("short-lived", "a"), ("mended", "b"), ("retyped", "b")]
    expected = [(*event, "ncr_detected") for event in detected]
    assert_rows(
        client_notifications(warehouse),
        [*expected, ("short-lived", "b", "ncr_resolved")],
    )
    assert_rows(
        warehouse.alerts.read().select("source_document_id"), [e[:1] for e in detected]
    )


def test_streamed_files_and_stored_runs_are_interleaved_in_run_order(spark, tmp_path):
    files = [
        ("a", "regulator", make_workbook(make_report("first"))),
        ("c", "regulator", make_workbook(make_report("third"))),
        ("c", "regulator", b""),
        ("unscheduled", "regulator", make_workbook(make_report("stray"))),
    ]
    input_dir = write_inputs(
        tmp_path,
        ingest_runs=[
            run(batch_id, f"2024-0{3 + n}-01", n < 3)
            for n, batch_id in enumerate("abcd")
        ],
        raw_exports=raw_rows(make_report("second", "b"), make_report("fourth", "d")),
        site_registry=[
            {"registry_site_id": "R1", "location_id": "L1"},
            {"registry_site_id": "R2"},
        ],
        source_specs=[asdict(SPEC)],
        export_files=[
            dict(
                source_file=str(n),
                ingestion_batch_id=batch_id,
                source=source,
                content=content,
            )
            for n, (batch_id, source, content) in enumerate(files)
        ],
        **CLIENT,
    )
    result = streams.stream_landing_to_outbox(spark, input_dir)
    expected = [
        ("first", month_start(3), "ncr_resolved", 6),
        ("second", month_start(4), "ncr_detected", 3),
        ("third", month_start(5), "ncr_detected", 3),
        ("fourth", month_start(6), "ncr_detected", 3),
        (None, None, None, 0),
    ]
    assert_rows(result.select("source_document_id", *result.columns[-3:]), expected)


def test_outboxes_handle_incremental_loads_early_receipts_and_retries(
    tangle, tangle_sql
):
    warehouse = tangle.warehouse(runs=tangle.runs, events=materialize(tangle.events))
    audience = tangle.audience._replace(supply_links=tangle.supply_links)
    first_load, second_load = split_into_loads(tangle.runs, 2)

    def process_load(load):
        monitoring.queue_notifications(warehouse, audience, load)
        monitoring.update_geo_risk(warehouse, load)
        monitoring.queue_risk_alerts(warehouse, audience, load)

    def merge_receipts(condition):
        receipts = tangle.notification_receipts.filter(condition)
        monitoring.merge_notification_receipts(warehouse, receipts)

    process_load(first_load)
    with failing_write(warehouse.outbox):
        merge_receipts("receipt_id >= 20")
    merge_receipts("receipt_id >= 20")
    process_load(second_load)
    merge_receipts("receipt_id < 30")
    monitoring.queue_notifications(warehouse, audience)
    assert_rows(warehouse.outbox.read(), tangle_sql["outbox_delivery_status"])
    assert_rows(warehouse.risk_outbox.read(), tangle_sql["risk_alert_outbox"])


def test_large_receipt_batches_are_merged_without_joining_on_events(
    spark, tangle_dir, tangle_sql, monkeypatch
):
    monkeypatch.setattr("sitewatch.operators.joins.SIFTED_FROM_BYTES", 0)
    monkeypatch.setattr(monitoring, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        monitoring, "touched_by", lambda *_: pytest.fail("Joined on the events")
    )
    merged = clients.outbox_delivery_status(spark, tangle_dir)
    assert_rows(merged, tangle_sql["outbox_delivery_status"])
