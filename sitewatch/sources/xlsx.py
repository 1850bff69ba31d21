"""Read cells from the first sheet of an xlsx workbook (ECMA-376)."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

from sitewatch.sources.cells import (
    EPOCH_1900,
    EPOCH_1904,
    Cell,
    format_numeric_cell,
    is_date_format,
)

# OOXML escapes for control characters and for an underscore that would otherwise start an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")
_LETTER_VALUES = {
    letter: value for value, letter in enumerate(ascii_uppercase, start=1)
}

_CHUNK_BYTES = 1 << 16


def xlsx_cells(content: bytes) -> Iterator[Cell]:
    """Yield every cell of the first sheet listed in the workbook. Raises if the file is corrupt."""
    with ZipFile(io.BytesIO(content)) as archive:
        book_path = _read_relationships(archive, "")["officeDocument"]
        book = fromstring(archive.read(book_path))
        parts = _read_relationships(archive, book_path)
        sheet = book.find("{*}sheets/{*}sheet")
        sheet_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
        settings = book.findall("{*}workbookPr")
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        date_styles = _read_date_styles(archive, parts.get("styles"))
        epochs = dict.fromkeys(
            date_styles, EPOCH_1904 if uses_1904_epoch else EPOCH_1900
        )
        items = _iter_children(archive, parts.get("sharedStrings"), "{*}sst", "si")
        shared_strings = [
            _join_text_runs(item, item.tag.removesuffix("si")) for item in items
        ]

        row_number = 0
        for row in _iter_children(archive, parts[sheet_id], "*/{*}sheetData", "row"):
            row_number, column = int(row.get("r", row_number + 1)), 0
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = (
                    _column_number(address.rstrip(digits)) if address else column + 1
                )
                yield row_number, column, _cell_text(
                    cell, namespace, shared_strings, epochs
                )


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")
        if path in archive.NameToInfo:
            paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
    return paths


def _iter_children(
    archive: ZipFile, path: str | None, parent_xpath: str, tag: str
) -> Iterator[Element]:
    """Stream an element's ``tag`` children from an XML part, buffering one chunk at a time."""
    if path is None:
        return
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(path) as part:
        while chunk := part.read(_CHUNK_BYTES):
            if (parent_element := document.find(parent_xpath)) is not None:
                # Hold back the last child, which may continue in this chunk.
                completed, parent_element[:] = parent_element[:-1], parent_element[-1:]
                yield from (
                    child for child in completed if child.tag.rpartition("}")[2] == tag
                )
            parser.feed(chunk)
    parser.close()
    yield from document.iterfind(f"{parent_xpath}/{{*}}{tag}")


def _read_date_styles(archive: ZipFile, path: str | None) -> list[str]:
    if path is None:
        return []
    styles = fromstring(archive.read(path))
    formats = styles.findall("{*}numFmts/{*}numFmt")
    custom_formats = {
        int(entry.get("numFmtId")): entry.get("formatCode") for entry in formats
    }
    return [
        str(style_index)
        for style_index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if is_date_format(int(style.get("numFmtId", 0)), custom_formats)
    ]


def _column_number(letters: str) -> int:
    if len(letters) == 1:
        return _LETTER_VALUES[letters]
    number = 0
    for letter in _COLUMN_LETTERS.fullmatch(letters)[0]:
        number = number * 26 + _LETTER_VALUES[letter]
    return number


def _join_text_runs(item: Element, namespace: str) -> str:
    """Concatenate a string item's text and rich text runs, excluding phonetic runs."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _cell_text(
    cell: Element,
    namespace: str,
    shared_strings: list[str],
    epochs: dict[str, datetime],
) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _join_text_runs(item, namespace)
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "n":
        return format_numeric_cell(float(value), epochs.get(cell.get("s", "0")))
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    if cell_type == "d":
        return value.replace("T", " ")
    return _unescape(value)
