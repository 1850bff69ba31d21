"""Convert spreadsheet cells to text. Shared by the XLS and XLSX readers."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal

# (row, column, text), with 1-based row and column numbers.
Cell = tuple[int, int, str | None]

EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

# Built-in number formats for dates and times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def is_date_format(format_id: int, custom_formats: dict[int, str]) -> bool:
    """Return whether a number format displays values as dates or times."""
    if format_id not in custom_formats:
        return format_id in _DATE_FORMAT_IDS
    return bool(
        re.search("(?i)[dmyhs]", _FORMAT_LITERALS.sub("", custom_formats[format_id]))
    )


def format_numeric_cell(value: float, epoch: datetime | None) -> str:
    """Format a number as its shortest decimal string, or as a timestamp if ``epoch`` is given."""
    if epoch is not None:
        try:
            return (
                epoch + timedelta(seconds=math.floor(value * 86400 + 0.5))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return format_numeric_cell(value, None)
    return format(Decimal(repr(value + 0.0)).normalize(), "f")


def cells_to_rows(cells: Iterable[Cell]) -> list[tuple[int, list[str | None]]]:
    """Group cells into sorted non-empty rows, each from column A to its last non-empty cell."""
    rows = defaultdict(dict)
    for row, column, text in cells:
        if text:
            rows[row][column] = text
    return [
        (
            row,
            [
                text_by_column.get(column)
                for column in range(1, max(text_by_column) + 1)
            ],
        )
        for row, text_by_column in sorted(rows.items())
    ]
