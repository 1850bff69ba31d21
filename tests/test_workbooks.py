import random
from datetime import datetime
from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.queries import loading
from sitewatch.sources.cells import cells_to_rows
from sitewatch.sources.workbooks import ROWS_PER_PART
from sitewatch.sources.xls import xls_cells
from sitewatch.sources.xlsx import xlsx_cells
from tests.support.tables import assert_rows, write_inputs
from tests.support.workbooks import pack_record, xls, xlsx, xlsx_from_xml

SHEET = {
    1: ["Title"],
    2: ["", None],
    4: [None, " ", "007", 123, 123.0, 2.5, -4, 1e-07, 1e21, ""],
    5: [
        datetime(2024, 3, 5),
        datetime(2024, 3, 5, 23, 59, 59, 600_000),
        "Éa <&> Жец 𠀋\n",
    ],
    9: [None] * 27 + ["far"],
}
EXPECTED_ROWS = [
    (1, ["Title"]),
    (4, [None, " ", "007", "123", "123", "2.5", "-4", "0.0000001", "1" + "0" * 21]),
    (5, ["2024-03-05 00:00:00", "2024-03-06 00:00:00", "Éa <&> Жец 𠀋\n"]),
    (9, [None] * 27 + ["far"]),
]


def test_xlsx_and_xls_parse_to_same_rows():
    assert cells_to_rows(xlsx_cells(xlsx(SHEET))) == EXPECTED_ROWS
    assert cells_to_rows(xls_cells(xls(SHEET))) == EXPECTED_ROWS


@given(st.lists(st.text("ab é布𠀋", max_size=40), max_size=12), st.integers(14, 60))
@settings(deadline=None, database=None)
def test_xls_parses_strings_split_at_any_record_boundary(texts, piece_size):
    cells = xls_cells(xls({1: texts}, piece_size=piece_size))
    assert [text for _, _, text in cells] == texts


def test_xlsx_parses_formulas_rich_text_styles_and_cells_without_references():
    cells = [
        '<c t="s"><v>0</v></c>',
        "<c><f>1+1</f><v>2</v></c>",
        '<c t="str"><f>A1</f><v>a_x000D_b_x005F_x000D_</v></c>',
        '<c t="b"><v>1</v></c>',
        '<c t="e"><v>#N/A</v></c>',
        '<c s="2"><v>0.5</v></c>',
        '<c s="3"><v>30</v></c>',
        '<c s="1"/>',
    ]
    rich_text = "<si><r><t>Ac</t></r><r><rPr><b/></rPr><t>me </t></r><rPh><t>hint</t></rPh></si>"
    content = xlsx_from_xml(
        f"<row/><row>{''.join(cells)}</row>", rich_text, '<workbookPr date1904="1"/>'
    )
    expected = [
        "Acme ",
        "2",
        "a\rb_x000D_",
        "TRUE",
        "#N/A",
        "1904-01-01 12:00:00",
        "30",
    ]
    assert cells_to_rows(xlsx_cells(content)) == [(2, expected)]


def test_xls_parses_formulas_rk_numbers_booleans_and_errors_and_skips_charts():
    def pack_cell(record_type, column, data):
        return pack_record(record_type, pack("<HHH", 0, column, 0) + data)

    chart = (
        pack_record(0x0809, bytes(16))
        + pack_cell(0x0203, 9, pack("<d", 1))
        + pack_record(0x000A)
    )
    records = [
        pack_cell(0x00BD, 0, pack("<iHiH", 250 << 2 | 3, 1, 45356 << 2 | 2, 1)),
        pack_cell(0x027E, 2, pack("<d", -1.5)[4:]),
        chart,
        pack_cell(0x0006, 3, pack("<d8x", 7)),
        pack_cell(0x0006, 4, pack("<6xH8x", 0xFFFF)) + pack_record(0x0207, b"\2\0\0ok"),
        pack_cell(0x0204, 5, b"\2\0\0" + "é!".encode("latin-1")),
        pack_cell(0x0205, 6, bytes([0, 0])),
        pack_cell(0x0205, 7, bytes([42, 1])),
    ]
    expected = ["2.5", "2024-03-05 00:00:00", "-1.5", "7", "ok", "é!", "FALSE", "#N/A"]
    assert cells_to_rows(xls_cells(xls({}, b"".join(records)))) == [(1, expected)]


@pytest.mark.parametrize(
    ("scan", "write", "other"),
    [
        (loading.workbook_scan, xlsx, xls),
        (loading.legacy_workbook_scan, xls, xlsx),
    ],
)
def test_scans_detect_format_by_content_and_skip_corrupt_files(
    spark, tmp_path, scan, write, other
):
    long_sheet = {
        row_num: [row_num, "x"] for row_num in range(1, 2 * ROWS_PER_PART + 2)
    }
    names = [
        "a.xlsx",
        "wrong.txt",
        "_hidden",
        ".dot",
        "50% + é/[1]*?:#.xls",
        "a%20b.gz",
        "",
    ]
    # The corrupt files are synthetic test data.
    files = dict.fromkeys(names, write(SHEET)) | {
        "long": write(long_sheet),
        "other format": other(SHEET),
        "older format": xls(SHEET, version=0x0500),
        "cut off": write(long_sheet)[:3000],
        "broken sheet": xlsx_from_xml('<row r="1"><c><v>1</v></c></row><row>'),
        "noise": write(SHEET)[:8] + random.Random(1).randbytes(4000),
        "error page": b"<html>",
        "empty": b"",
    }
    rows = [
        {
            "source_file": name,
            "source": "any one",
            "ingestion_batch_id": "",
            "content": content,
        }
        for name, content in files.items()
    ]
    expected = [
        (name, row_num, tuple(cells))
        for name in names
        for row_num, cells in EXPECTED_ROWS
    ]
    expected += [("long", row_num, (str(row_num), "x")) for row_num in long_sheet]
    assert_rows(scan(spark, write_inputs(tmp_path, export_files=rows)), expected)
