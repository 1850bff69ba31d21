from dataclasses import asdict
from datetime import UTC, date, datetime

import pytest

from sitewatch.plans import ingest
from sitewatch.plans.warehouse import Warehouse
from sitewatch.queries import loading, streams
from sitewatch.schemas import EXPORT_FILES, to_ddl
from sitewatch.sources import landing
from sitewatch.sources.specs import SourceSpec, specs_from_yaml
from sitewatch.sources.workbooks import ROWS_PER_PART
from sitewatch.streaming import jobs
from tests.support.tables import assert_rows, write_inputs
from tests.support.workbooks import xls, xlsx

SPECS = [
    SourceSpec(
        "main",
        "export_*",
        2,
        {"doc_ref": "Réf", "site_name": "Site", "city": "Town"},
        ["N/A"],
    ),
    SourceSpec(
        "annex", "*_annex", 25, {"doc_ref": "No", "site_name": "No", "city": None}, []
    ),
]
HEADER = ["Réf", "Site", "Town"]
LONG_SHEET_ROW_NUMBERS = range(3, ROWS_PER_PART + 10)

# Maps file name to (source, content). The corrupt files are synthetic.
FILES = {
    "export_plain": (
        "main",
        xlsx({1: ["Title"], 2: HEADER, 3: [7, " Acme ", "N/A"], 5: ["End"]}),
    ),
    "export_mixed": (
        "main",
        xlsx(
            {1: ["site", " TOWN\n", None, " Extra ", " RÉF", "Site"], 2: list("abcdef")}
        ),
    ),
    "export_row_20": ("main", xlsx({20: HEADER, 21: ["1", "N/A "]})),
    "export_row_21": ("main", xlsx({21: HEADER, 22: ["1"]})),
    "export_long": (
        "main",
        xlsx(
            {2: HEADER}
            | {row_number: [row_number] for row_number in LONG_SHEET_ROW_NUMBERS}
        ),
    ),
    "export_header_only": ("main", xlsx({2: HEADER})),
    "export_short": ("main", xlsx({2: ["Réf", "Site"], 3: HEADER, 4: ["1"]})),
    "export_old": ("main", xls({2: HEADER, 3: [8, "Zeta"]})),
    "export_cut": ("main", xlsx({2: HEADER})[:99]),
    "export_empty": ("main", b""),
    "export_annex": ("nobody", xlsx({25: ["No"], 26: ["N/A"]})),
}
EXPECTED_ROWS = [
    ("main", "export_plain", 3, "7", " Acme ", None),
    ("main", "export_plain", 5, "End", None, None),
    *(
        ("main", "export_long", row_number, str(row_number), None, None)
        for row_number in LONG_SHEET_ROW_NUMBERS
    ),
]
EXPECTED_HEADER_SEARCH_ROWS = [
    ("main", "export_mixed", 2, "e", "f", "b"),
    ("main", "export_row_20", 21, "1", "N/A ", None),
]
EXPECTED_REPORT = [
    ("export_plain", "xlsx", "loaded", 2, 2),
    ("export_mixed", "xlsx", "loaded", 1, 1),
    ("export_row_20", "xlsx", "loaded", 20, 1),
    ("export_row_21", "xlsx", "no_header", None, 0),
    ("export_long", "xlsx", "loaded", 2, len(LONG_SHEET_ROW_NUMBERS)),
    ("export_header_only", "xlsx", "loaded", 2, 0),
    ("export_short", "xlsx", "missing_columns", 2, 0),
    ("export_old", "xls", "loaded", 2, 1),
    ("export_cut", "xlsx", "unreadable", None, 0),
    ("export_empty", "xls", "unreadable", None, 0),
    ("export_annex", "xlsx", "unknown_source", None, 0),
]


def select_compared_columns(raw_df):
    return raw_df.select(
        "source", "source_file", "row_ord", "doc_ref", "site_name", "city"
    )


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    files = [
        {
            "source_file": name,
            "source": source,
            "ingestion_batch_id": "007",
            "content": content,
        }
        for name, (source, content) in FILES.items()
    ]
    input_dir = tmp_path_factory.mktemp("exports")
    return write_inputs(input_dir, export_files=files, source_specs=map(asdict, SPECS))


@pytest.fixture
def empty_warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (loading.ingest_exports, EXPECTED_HEADER_SEARCH_ROWS),
        (streams.stream_export_ingest, EXPECTED_HEADER_SEARCH_ROWS),
        (
            loading.ingest_all_formats,
            [
                *EXPECTED_HEADER_SEARCH_ROWS,
                ("main", "export_old", 3, "8", "Zeta", None),
            ],
        ),
        (
            loading.configured_ingest,
            [("annex", "export_annex", 26, "N/A", "N/A", None)],
        ),
    ],
)
def test_ingest_queries_load_expected_rows(spark, inputs, query, expected):
    raw_df = query(spark, inputs)
    assert_rows(select_compared_columns(raw_df), EXPECTED_ROWS + expected)
    assert_rows(
        raw_df.select("ingestion_batch_id", "country").distinct(), [("007", None)]
    )


def test_load_report_includes_every_file(spark, inputs):
    assert_rows(loading.file_load_report(spark, inputs), EXPECTED_REPORT)


def test_schema_drift_lists_missing_extra_and_overridden_headers(spark, inputs):
    expected = [
        ("export_mixed", "unexpected", "site", 1, "warn"),
        ("export_mixed", "unexpected", "Extra", 4, "warn"),
        ("export_short", "missing", "Town", 0, "error"),
    ]
    assert_rows(loading.schema_drift(spark, inputs), expected)


def test_folder_ingestion_is_idempotent_and_reports_failures(
    empty_warehouse, tmp_path, caplog
):
    export_dir = tmp_path / "in [1]"
    export_dir.mkdir()
    for name in ("export_plain", "export_mixed", "export_cut", "export_empty"):
        (export_dir / f"{name} 50%+é").write_bytes(FILES[name][1])
    run_ts = datetime(2025, 1, 6, 12, 0, 5, tzinfo=UTC)
    options = {"path": str(export_dir), "specs": SPECS, "is_full_snapshot": True}

    batch_id = ingest.ingest_export(empty_warehouse, "main", run_ts=run_ts, **options)
    ingest.ingest_export(empty_warehouse, "main", batch_id=batch_id, **options)

    reports = empty_warehouse.load_reports.read()
    assert empty_warehouse.raw.read().count() == 3
    assert empty_warehouse.header_drift.read().count() == 2
    assert_rows(
        empty_warehouse.runs.read(), [("run_20250106_120005", "main", run_ts, False)]
    )
    assert_rows(
        reports.filter("status <> 'loaded'").select("source_file", "status"),
        [("export_cut 50%+é", "unreadable"), ("export_empty 50%+é", "unreadable")],
    )
    assert "2 file(s) of main not loaded, unreadable" in caplog.text
    assert "2 unexpected column(s)" in caplog.text
    with pytest.raises(ValueError, match="belongs to the source"):
        ingest.ingest_export(empty_warehouse, "annex", batch_id=batch_id, **options)


def test_arbitrary_names_round_trip_through_landing_folder(spark, tmp_path):
    names = [
        "निरीक्षण " * 40,
        "x" * 300,
        "_a",
        ".b.crc",
        "_SUCCESS",
        "",
        "a/b:c%41",
        "..",
        "plain",
    ]
    files = [
        (name, names[n - 1], names[n - 2], name.encode())
        for n, name in enumerate(names)
    ]
    files += [("empty.xlsx", "main", "007", b""), ("full.xlsx", "main", "007", b"\n1")]
    landing.write_landing(
        spark.createDataFrame(files, to_ddl(EXPORT_FILES)), str(tmp_path)
    )
    assert_rows(landing.read_landing(spark, str(tmp_path)), files)
    assert (tmp_path / "source=main" / "batch=007" / "full.xlsx").read_bytes() == b"\n1"


@pytest.mark.parametrize("watched", [False, True])
def test_files_spark_normally_skips_are_loaded_or_reported(
    empty_warehouse, tmp_path, watched
):
    batch_dir = tmp_path / "in é" / "source=main" / "batch=007"
    batch_dir.mkdir(parents=True)
    valid_files = ["a.xlsx", "_b.xlsx", ".c.xlsx", "निरीक्षण" * 9]
    for name in valid_files:
        (batch_dir / name).write_bytes(FILES["export_mixed"][1])
    for name in ("_empty.xlsx", "empty.xlsx", "_SUCCESS"):
        (batch_dir / name).touch()

    if watched:
        jobs.ingest_workbooks(
            empty_warehouse, str(tmp_path / "in é"), SPECS
        ).awaitTermination()
    else:
        ingest.ingest_export(
            empty_warehouse, "main", str(batch_dir), SPECS, is_full_snapshot=True
        )
        assert not empty_warehouse.runs.read().first().is_full_snapshot

    assert_rows(
        empty_warehouse.raw.read().select("source_file"),
        [(name,) for name in valid_files],
    )
    failed_loads = empty_warehouse.load_reports.read().filter("status <> 'loaded'")
    assert_rows(failed_loads.select("source_file"), [("_empty.xlsx",), ("empty.xlsx",)])


def test_ingest_folder_creates_one_run_per_source(empty_warehouse, tmp_path):
    export_dir = tmp_path / "mixed"
    export_dir.mkdir()
    for name in ("export_old", "export_annex"):
        (export_dir / name).write_bytes(FILES[name][1])
    (export_dir / "stray").write_bytes(FILES["export_plain"][1])

    batch_ids = ingest.ingest_folder(empty_warehouse, str(export_dir), SPECS, "x")

    expected_runs = [("x_annex", "annex"), ("x_main", "main")]
    assert batch_ids == ["x_annex", "x_main"]
    assert_rows(
        empty_warehouse.runs.read().select("ingestion_batch_id", "source"),
        expected_runs,
    )
    assert_rows(
        empty_warehouse.raw.read().select("ingestion_batch_id", "source"), expected_runs
    )
    assert (
        empty_warehouse.load_reports.read().filter("status = 'unknown_source'").count()
        == 1
    )


def test_ingest_raises_when_no_file_can_be_loaded(empty_warehouse, tmp_path):
    (tmp_path / "short.xlsx").write_bytes(FILES["export_short"][1])
    with pytest.raises(ValueError, match="missing_columns"):
        ingest.ingest_export(
            empty_warehouse, "main", str(tmp_path / "short.xlsx"), SPECS
        )
    with pytest.raises(FileNotFoundError):
        ingest.ingest_export(
            empty_warehouse, "main", str(tmp_path / "absent.xlsx"), SPECS
        )
    with pytest.raises(ValueError, match="No spec"):
        ingest.ingest_export(empty_warehouse, "nobody", str(tmp_path), SPECS)
    assert not empty_warehouse.runs.exists()


def test_specs_are_read_from_yaml(spark, tmp_path):
    spec_yaml = "source: annex\nfile_pattern: '*_annex'\nheader_row: 25\nheaders:\n  doc_ref: 'No'\n"
    (tmp_path / "annex.yml").write_text(spec_yaml)
    assert specs_from_yaml(spark, str(tmp_path)) == [
        SourceSpec("annex", "*_annex", 25, {"doc_ref": "No"})
    ]
    assert "N/A" in specs_from_yaml(spark, str(tmp_path))[0].missing_tokens
    with pytest.raises(ValueError, match="unknown fields"):
        SourceSpec("annex", "*", 1, {"docref": "No"})


def test_accepted_types_are_overwritten_atomically(empty_warehouse, tmp_path):
    path = tmp_path / "types.csv"
    header = "document_type,added_at,added_by\n"
    for lines in (
        "OLD,2020-01-01,x\n",
        ' GMPC ,2021-11-24,"a, ""b""\nc\\"\nAUDIT,,""\n',
    ):
        path.write_text(header + lines)
        ingest.load_accepted_types(empty_warehouse, str(path))
    path.write_text(header + "GMPC,yesterday,x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        ingest.load_accepted_types(empty_warehouse, str(path))
    expected = [(" GMPC ", date(2021, 11, 24), 'a, "b"\nc\\'), ("AUDIT", None, None)]
    assert_rows(empty_warehouse.accepted_types.read(), expected)
