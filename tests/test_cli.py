"""End-to-end CLI tests against a fresh deployment."""

import shutil
from dataclasses import asdict
from datetime import UTC, datetime

import pytest

from sitewatch.cli import main
from sitewatch.plans.warehouse import Warehouse
from sitewatch.schemas import EXPORT_FIELDS
from sitewatch.sources.specs import SourceSpec
from tests.support.tables import assert_rows, raw_rows, write_inputs
from tests.support.workbooks import xls, xlsx

SPEC = SourceSpec("regulator", "*", 1, {name: name.upper() for name in EXPORT_FIELDS})

RECEIVED = {"received_at": datetime(2025, 1, 7, tzinfo=UTC)}
RECEIPT = {"receipt_id": 1, "source_document_id": "2", "status": "sent", **RECEIVED}
AUDIT = {
    "record_id": 1,
    "report_ref": "A1",
    "report_type": "GMPC",
    "facility_name": "Zeta",
    "facility_country": "Norland",
    "audited_on": "05/03/2024",
    "reported_on": "06/03/2024",
    **RECEIVED,
}


def make_sheet(*overrides):
    rows = [
        EXPORT_FIELDS,
        *([row.get(name) for name in EXPORT_FIELDS] for row in raw_rows(*overrides)),
    ]
    return dict(enumerate(rows, 5))


@pytest.fixture
def command(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs",
        source_specs=[asdict(SPEC)],
        accepted_types=[{"document_type": "GMPC"}],
        site_registry=[
            {
                "registry_site_id": "R1",
                "canonical_name": "Acme Labs.",
                "country": "Norland",
            },
            {"registry_site_id": "R2", "canonical_name": "Zeta", "country": "Norland"},
        ],
        client_accounts=[{"client_id": 5, "channels": ["push"]}],
        client_sites=[{"client_id": 5, "location_id": "L1"}],
        delivery_receipts=[RECEIPT],
        audit_records=[AUDIT],
    )
    common_args = ["--inputs", input_dir, "--warehouse", tmp_path / "warehouse"]
    return lambda *args: main([str(arg) for arg in (*common_args, *args)], spark)


def test_two_exports_from_initial_load_to_ncr_resolution(
    spark, tmp_path, command, capsys
):
    first_export = tmp_path / "first.xls"
    second_export = tmp_path / "second.xlsx"
    first_export.write_bytes(
        xls(
            make_sheet(
                {"doc_ref": 1},
                {"doc_ref": 2, "document_type": "GMPNC"},
                {"country": None},
            )
        )
    )
    second_export.write_bytes(xlsx(make_sheet({"doc_ref": 3}, {"doc_ref": 3})))
    export_args = "--source", "regulator", "--full-snapshot", "--file"
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    assert command("run", *export_args, first_export, "--at", "2025-01-06T12:00Z") == 0
    assert capsys.readouterr().out == "run_20250106_120000\n"
    batch_args = "--at", "2025-02-06T12:00Z", "--batch-id", "second"
    assert command("ingest", *export_args, second_export, *batch_args) == 0
    assert command("publish") == command("notify") == command("curate") == 0

    assert_rows(
        warehouse.compliance.read().select("registry_site_id", "source_document_id"),
        [("R1", "1"), ("R1", "2"), ("R1", "3"), ("R2", None)],
    )
    assert_rows(warehouse.rejected.read().select("rejection_reason"), [("country",)])
    assert_rows(warehouse.alerts.read().select("source_document_id"), [("2",)])
    assert_rows(warehouse.review_queue.read().select("registry_site_id"), [("R1",)])
    assert_rows(
        warehouse.outbox.read()
        .filter("stage = 2")
        .select("event_type", "recipient_id", "channel"),
        [("ncr_detected", "5", "push"), ("ncr_resolved", "5", "push")],
    )
    assert command("check", "--batch-id", "run_20250106_120000") == 0
    assert command("check") == 1

    assert command("query", "match_summary", "--output", tmp_path / "summary") == 0
    assert_rows(spark.read.parquet(str(tmp_path / "summary")), [(0, 1, 0)])

    assert command("receipts") == command("history") == command("audit") == 0
    assert command("compact") == command("accepted", "--all-providers") == 0
    assert "bronze" in capsys.readouterr().out.split()
    assert_rows(warehouse.alerts.read().select("notification_status"), [("sent",)])
    assert_rows(warehouse.site_history.read().select("location_id"), [("L1",)])
    assert_rows(
        warehouse.compliance.read().select("registry_site_id", "source_document_id"),
        [("R1", "1"), ("R1", "3"), ("R2", "A1")],
    )

    assert command("--match-threshold", "99", "match") == 0
    assert "{'exact': 0, 'fuzzy': 0, 'unmatched': 1}" in capsys.readouterr().out


def test_merge_publish_and_rematch_after_registry_change(spark, tmp_path, command):
    export_path = tmp_path / "export.xlsx"
    registry_path = tmp_path / "inputs" / "site_registry.parquet"
    export_path.write_bytes(xlsx(make_sheet({"document_type": "GMPNC"})))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert command("ingest", "--source", "regulator", "--file", export_path) == 0
    assert command("publish", "--merge") == 0
    assert_rows(warehouse.sites.read().select("registry_site_id"), [("R1",)])
    assert_rows(warehouse.alerts.read().select("source_document_id"), [("1",)])

    previous_registry = shutil.copy(registry_path, tmp_path / "previous.parquet")
    write_inputs(
        registry_path.parent,
        site_registry=[{"registry_site_id": "R3", "location_id": "L1"}],
    )
    assert command("match", "--previous-registry", previous_registry) == 0
    assert_rows(warehouse.sites.read().select("registry_site_id"), [("R3",)])


def test_watch_processes_workbook_from_landing_to_outbox(spark, tmp_path, command):
    batch_dir = tmp_path / "landing" / "source=regulator" / "batch=monday"
    batch_dir.mkdir(parents=True)
    (batch_dir / "export.xls").write_bytes(xls(make_sheet({"document_type": "GMPNC"})))
    assert command("watch", "runs", "--landing", tmp_path / "landing") == 0
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    notifications = (
        warehouse.outbox.read()
        .filter("stage = 2")
        .select("detected_in_batch_id", "recipient_id")
    )
    assert_rows(notifications, [("monday", "5")])
    assert warehouse.compliance.read().filter("document_type = 'GMPNC'").count() == 1


def test_query_writes_result_to_parquet(spark, tmp_path, command):
    assert command("query", "match_summary", "--output", tmp_path / "result") == 0
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(0, 0, 0)])
