"""Test that the curated compliance table derives sites and documents from one raw history scan."""

from unittest import mock

from sitewatch.queries import publishing
from sitewatch.session import materialize
from tests.support.tables import assert_rows, raw_rows, run, write_inputs


def test_single_scan_retains_site_whose_document_changed_location(
    spark, tmp_path, monkeypatch
):
    location_update = {"location_id": "L2", "last_updated_date": "2024-03-01"}
    registry_entry = {
        "registry_site_id": "R1",
        "canonical_name": "Acme Labs",
        "country": "Norland",
    }
    input_dir = write_inputs(
        tmp_path,
        raw_exports=raw_rows({}, {}, location_update),
        ingest_runs=[run("a", "2024-04-01")],
        site_registry=[registry_entry],
    )
    materialize_spy = mock.Mock(wraps=materialize)
    for module in ("queries.layers", "operators.matching"):
        monkeypatch.setattr(f"sitewatch.{module}.materialize", materialize_spy)
    result = publishing.site_compliance_curated(spark, input_dir)
    assert_rows(
        result.select("registry_site_id", "document_type"),
        [("R1", "GMPC"), ("R1", None)],
    )
    evaluated_dfs = [result, *(call.args[0] for call in materialize_spy.call_args_list)]
    assert sum("raw_exports" in str(df.inputFiles()) for df in evaluated_dfs) == 1
