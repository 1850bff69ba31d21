"""Column expressions for header matching, JSON envelopes and deterministic IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace, sha2, substring, trim


def text_literal(text: str | None) -> str:
    """Return a SQL string literal, hex-encoded so quotes and ``${...}`` are not interpreted."""
    return "NULL" if text is None else f"string(X'{text.encode().hex()}')"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def header_key(text: Column) -> Column:
    """Normalize a sheet header for comparison by stripping and lowercasing it."""
    return lower(strip_whitespace(text))


def normalize_text(text: str | Column) -> Column:
    """Lowercase the text, collapse non-alphanumeric runs to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a pattern whose only wildcard is ``*``."""
    like_pattern = pattern.translate(
        str.maketrans({"\\": "\\\\", "%": "\\%", "_": "\\_", "*": "%"})
    )
    return text.like(like_pattern)


def json_object(*names: str) -> Column:
    """Serialize the named columns as compact JSON, including null fields."""
    return expr(
        f"to_json(struct({', '.join(names)}), map('ignoreNullFields', 'false'))"
    )


def stable_id(*names: str) -> Column:
    """Hash the named columns into a deterministic 128-bit ID that is stable across retries."""
    return substring(sha2(json_object(*names), 256), 1, 32)
