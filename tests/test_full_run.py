"""Test full pipeline runs against independently computed expected results."""

from dataclasses import asdict

import pyarrow as pa
import pytest

from sitewatch.queries import loading, publishing
from sitewatch.schemas import EXPORT_FIELDS
from sitewatch.sources.cells import cells_to_rows
from sitewatch.sources.specs import SourceSpec
from sitewatch.sources.xlsx import xlsx_cells
from tests.support.tables import assert_rows, raw_rows, run, write_inputs
from tests.support.workbooks import xlsx


def expected_file_rows(file, spec, read_cells=xlsx_cells):
    """Yield the expected rows for one file by applying the ingestion rules in plain Python."""
    try:
        sheet = cells_to_rows(read_cells(file["content"]))
    except Exception:
        return
    required_headers = {
        name: text.strip().lower()
        for name, text in spec["headers"].items()
        if text is not None
    }
    normalized_rows = [
        (row_number, [cell and cell.strip().lower() for cell in cells])
        for row_number, cells in sheet
    ]
    header_candidates = [
        (row_number, keys)
        for row_number, keys in normalized_rows
        if row_number <= 20 and required_headers["doc_ref"] in keys
    ]
    if not header_candidates or not set(required_headers.values()) <= set(
        header_candidates[0][1]
    ):
        return
    header_row, keys = header_candidates[0]
    for row_number, cells in sheet:
        if row_number > header_row:
            values = [
                None if cell in spec["missing_tokens"] else cell for cell in cells
            ]
            values_by_header = dict(zip(keys, values + [None] * len(keys)))
            yield file | {"row_ord": row_number} | {
                name: values_by_header[key] for name, key in required_headers.items()
            }


@pytest.fixture(scope="module")
def new_rows(sample_sql):
    specs = {spec["source"]: spec for spec in sample_sql.rows("source_specs")}
    files = [
        file for file in sample_sql.rows("export_files") if file["source"] in specs
    ]
    rows = [
        row for file in files for row in expected_file_rows(file, specs[file["source"]])
    ]
    assert rows
    return rows


def test_sample_ingestion_matches_reference_implementation(
    spark, sample_dir, sample_sql, new_rows
):
    expected = pa.Table.from_pylist(new_rows, sample_sql["raw_exports"].schema)
    assert_rows(loading.ingest_exports(spark, sample_dir), expected)


def test_full_run_skips_already_ingested_rows_and_unusable_files(spark, tmp_path):
    rows = raw_rows(
        {"doc_ref": "same row as history"}, {"doc_ref": "new"}, {"doc_ref": "N/A"}
    )
    sheet = [
        EXPORT_FIELDS,
        *([row.get(name) for name in EXPORT_FIELDS] for row in rows),
    ]
    base_file = {
        "source": "regulator",
        "ingestion_batch_id": "a",
        "content": xlsx(dict(enumerate(sheet, 1))),
    }
    input_dir = write_inputs(
        tmp_path,
        ingest_runs=[run("a", "2024-03-01")],
        raw_exports=raw_rows({"doc_ref": "history", "row_ord": 2}),
        site_registry=[
            {"registry_site_id": "R1", "location_id": "L1"},
            {"registry_site_id": "R2"},
        ],
        source_specs=[
            asdict(
                SourceSpec("regulator", "*", 1, dict(zip(EXPORT_FIELDS, EXPORT_FIELDS)))
            )
        ],
        export_files=[
            base_file | {"source_file": "export.xlsx"},
            base_file | {"source_file": "unlogged.xlsx", "ingestion_batch_id": "b"},
            base_file | {"source_file": "empty.xlsx", "content": b""},
        ],
    )
    published = publishing.full_run(spark, input_dir).select(
        "registry_site_id", "source_document_id"
    )
    assert_rows(published, [("R1", "history"), ("R1", "new"), ("R2", None)])
