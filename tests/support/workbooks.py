"""Build minimal xls and xlsx workbooks. A sheet is a dict of row number to cell values."""

import io
import zipfile
from datetime import datetime, timedelta
from struct import pack
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_END_OF_CHAIN, _FREE = 0xFFFFFFFE, 0xFFFFFFFF


def _to_excel_serial(timestamp):
    return (timestamp - datetime(1899, 12, 30)) / timedelta(days=1)


def xlsx(sheet):
    """Build an xlsx workbook whose columns alternate between shared and inline strings."""
    shared_strings, rows = [], []
    for row_number, values in sheet.items():
        cells = []
        for index, value in enumerate(values):
            cell_ref = f'r="{chr(64 + index // 26) if index > 25 else ""}{chr(65 + index % 26)}{row_number}"'
            if isinstance(value, str) and index % 2:
                cells.append(
                    f'<c {cell_ref} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif isinstance(value, str):
                cells.append(f'<c {cell_ref} t="s"><v>{len(shared_strings)}</v></c>')
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif isinstance(value, datetime):
                cells.append(
                    f'<c {cell_ref} s="1"><v>{_to_excel_serial(value)}</v></c>'
                )
            elif value is not None:
                cells.append(f"<c {cell_ref}><v>{value}</v></c>")
        rows.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return xlsx_from_xml("".join(rows), "".join(shared_strings))


def xlsx_from_xml(rows, strings="", properties=""):
    """Build an xlsx workbook from XML fragments.

    The first sheet is stored as ``sheet2.xml``. Styles 1 and 2 are date formats; style 3 is a
    number format that only resembles one.
    """

    def build_relationships(*targets):
        entries = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    notes_rows = '<row r="1"><c r="A1"><v>0</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>
            <sheet name="Results" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{notes_rows}</sheetData></worksheet>",
        "xl/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{strings}</sst>",
        "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}><numFmts>
            <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def pack_record(record_type, data=b""):
    return pack("<HH", record_type, len(data)) + data


def xls(sheet, more_records=b"", piece_size=8224, version=0x0600):
    """Build an xls workbook, splitting the shared string table into ``piece_size``-byte records."""
    shared_strings, cells = [], []
    for row_number, values in sheet.items():
        for index, value in enumerate(values):
            cell_ref = pack("<HH", row_number - 1, index)
            if isinstance(value, str):
                cells.append(
                    pack_record(0x00FD, cell_ref + pack("<HI", 0, len(shared_strings)))
                )
                shared_strings.append(value)
            elif isinstance(value, datetime):
                cells.append(
                    pack_record(
                        0x0203, cell_ref + pack("<Hd", 1, _to_excel_serial(value))
                    )
                )
            elif isinstance(value, int):
                cells.append(
                    pack_record(0x027E, cell_ref + pack("<Hi", 0, value << 2 | 2))
                )
            elif value is not None:
                cells.append(pack_record(0x0203, cell_ref + pack("<Hd", 0, value)))

    def pack_substream(substream_type, body):
        return (
            pack_record(0x0809, pack("<HH12x", version, substream_type))
            + body
            + pack_record(0x000A)
        )

    def pack_globals(sheet_offset):
        styles = b"".join(
            pack_record(0x00E0, pack("<HH16x", 0, format_id)) for format_id in (0, 14)
        )
        boundsheet = pack_record(
            0x0085, pack("<IBBBB1s", sheet_offset, 0, 0, 1, 0, b"S")
        )
        return pack_substream(
            5, styles + boundsheet + _pack_shared_strings(shared_strings, piece_size)
        )

    return _build_compound_file(
        pack_globals(len(pack_globals(0)))
        + pack_substream(16, b"".join(cells) + more_records)
    )


def _pack_shared_strings(strings, piece_size):
    payloads = [pack("<II", len(strings), len(strings))]
    for text in strings:
        encoded = text.encode("utf-16-le")
        header = pack("<H", len(encoded) // 2)
        while header or encoded:
            if not header or len(payloads[-1]) + 5 > piece_size:
                payloads.append(b"")
            free_bytes = (piece_size - len(payloads[-1]) - len(header) - 1) // 2 * 2
            chunk = encoded[:free_bytes]
            encoded = encoded[free_bytes:]
            payloads[-1] += header + (
                b"\1" + chunk if any(chunk[1::2]) else b"\0" + chunk[::2]
            )
            header = b""
    return pack_record(0x00FC, payloads[0]) + b"".join(
        pack_record(0x003C, payload) for payload in payloads[1:]
    )


def _build_compound_file(stream):
    """Wrap a stream in an OLE2 compound file. A short stream is stored in mini sectors."""

    def build_chain(start, count):
        return [*range(start + 1, start + count), _END_OF_CHAIN]

    def pad_to_sector(data, fill=b"\0"):
        return data + fill * (-len(data) % 512)

    def pack_uint32s(values):
        return pack(f"<{len(values)}I", *values)

    def pack_dir_entry(name, size):
        return pack(
            "<64sH50xII4x", name.encode("utf-16-le"), 2 * len(name) + 2, 0, size
        )

    body = pad_to_sector(stream)
    sector_count = len(body) // 512
    directory = pad_to_sector(
        pack_dir_entry("Root Entry", len(body))
        + pack_dir_entry("Workbook", len(stream))
    )
    mini_fat = pad_to_sector(
        pack_uint32s(build_chain(0, min(sector_count * 8, 64))), b"\xff"
    )
    fat = pad_to_sector(
        pack_uint32s([*build_chain(0, sector_count), _END_OF_CHAIN, _END_OF_CHAIN]),
        b"\xff",
    )
    fat_sectors = [sector_count + 2 + n for n in range(len(fat) // 512)]
    header = bytes.fromhex("D0CF11E0A1B11AE1") + pack("<16x5H10x", 62, 3, 0xFFFE, 9, 6)
    header += pack_uint32s(
        [len(fat_sectors), sector_count, 0, 4096, sector_count + 1, 1, _END_OF_CHAIN, 0]
    )
    header += pack_uint32s(fat_sectors + [_FREE] * (109 - len(fat_sectors)))
    return header + body + directory + mini_fat + fat
