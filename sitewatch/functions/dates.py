"""Strict date parsing and UTC date helpers, independent of the session time zone."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

_YEAR = r"(?!0000)\d\d\d\d"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"[ T]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?"

# _TIME also matches midnight, but midnight is common enough to try first as a fast path.
_UTC_PATTERN = rf"\A{_DAY}(?:\z| 00:00:00\z|{_TIME}Z?\z)"
_OFFSET_PATTERN = rf"\A{_DAY}{_TIME}[+-]{_HOUR_MINUTE}\z"
_DAY_FIRST_PATTERN = rf"\A\d\d/\d\d/{_YEAR}\z"


def iso_day(name: str) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time and zone to a UTC date, or null if invalid.

    A plain cast would also accept ``2024`` or the spreadsheet serial ``45356`` as a year. Keep the
    expression short: validation repeats it five times in one generated method, and the JVM does
    not JIT-compile methods larger than 8,000 bytes.
    """
    local_time = f"try_cast(substr({name}, 1, 16) AS timestamp_ntz)"
    offset = f"try_cast(substr({name}, -6) AS INTERVAL HOUR TO MINUTE)"
    return expr(f"""
        CASE WHEN {name} RLIKE r'{_UTC_PATTERN}' THEN try_cast({name} AS date)
             WHEN {name} RLIKE r'{_OFFSET_PATTERN}' THEN date({local_time} - {offset})
        END""")


def day_first_day(name: str) -> Column:
    """Parse a strict ``DD/MM/YYYY`` string column to a date, or null if invalid."""
    iso = f"concat_ws('-', substr({name}, 7, 4), substr({name}, 4, 2), substr({name}, 1, 2))"
    return expr(
        f"CASE WHEN {name} RLIKE r'{_DAY_FIRST_PATTERN}' THEN try_cast({iso} AS date) END"
    )


def to_utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({name}) / 86400)))")


def date_literal(day: date | None) -> str:
    """Format a date as a SQL literal."""
    return "date(NULL)" if day is None else f"DATE'{day.isoformat()}'"


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
