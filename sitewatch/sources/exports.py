"""Parse export workbooks into raw rows: detect the header, map columns and report failures.

``decode_exports`` parses each file once; raw rows, the load report and schema drift are projections
of its result. No step shuffles, so the same code supports batch and streaming.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from sitewatch.functions.text import header_key, matches_pattern, strip_whitespace
from sitewatch.schemas import EXPORT_FIELDS
from sitewatch.sources.specs import SourceSpec
from sitewatch.sources.workbooks import ALL_FORMATS, decode_workbooks, detect_format

HEADER_SEARCH_ROWS = 20

# This field's header distinguishes the header row from any title rows above it.
_DOC_REF_INDEX = EXPORT_FIELDS.index("doc_ref")


def assign_sources(files_df: DataFrame, specs: Sequence[SourceSpec]) -> DataFrame:
    """Set ``source`` by file name pattern: the first match in source name order, or null."""
    source_matches = [
        when(matches_pattern(col("source_file"), spec.file_pattern), spec.source)
        for spec in sorted(specs, key=lambda spec: spec.source)
    ]
    return files_df.withColumn(
        "source", coalesce(*source_matches, lit(None).cast("string"))
    )


def decode_exports(
    files_df: DataFrame,
    specs: Sequence[SourceSpec],
    formats: Sequence[str] = ALL_FORMATS,
    search_header: bool = True,
) -> DataFrame:
    """Decode each file using its source spec and assign a load ``status``.

    With ``search_header``, the header is the first leading row containing the document key's
    header. Otherwise it is the spec's ``header_row``. Duplicate headers resolve to the rightmost.
    """
    spec = _lookup_source_spec(specs)
    is_accepted = col("file_format").isin(*formats)
    with_format_df = files_df.withColumn("file_format", detect_format())
    to_decode_df = with_format_df.withColumn(
        "content", when(is_accepted & spec.isNotNull(), col("content"))
    )
    head_rows = lit(HEADER_SEARCH_ROWS) if search_header else spec["header_row"]

    def is_header(row: Column) -> Column:
        if not search_header:
            return row["row_ord"] == col("spec.header_row")
        doc_ref_header = header_key(col("spec.headers")[_DOC_REF_INDEX])
        return array_contains(transform(row["cells"], header_key), doc_ref_header)

    return (
        decode_workbooks(to_decode_df, head_rows)
        .withColumn("spec", spec)
        .withColumn("header", get(F.filter("head", is_header), 0))
        .withColumn("found", reverse(transform("header.cells", header_key)))
        .withColumn("positions", transform("spec.headers", _rightmost_position))
        .withColumn(
            "missing",
            expr(
                "filter(spec.headers, (name, i) -> name IS NOT NULL AND positions[i] IS NULL)"
            ),
        )
        .withColumn(
            "status",
            when(isnull("spec"), "unknown_source")
            .when(~is_accepted, "not_" + "_or_".join(formats))
            .when(isnotnull("error"), "unreadable")
            .when(isnull("header"), "no_header")
            .when(size("missing") > 0, "missing_columns")
            .otherwise("loaded"),
        )
    )


def extract_raw_rows(exports_df: DataFrame) -> DataFrame:
    """Return one raw row per non-empty sheet row below the header of each loadable file."""
    cells_sql = "transform(positions, position -> get(line.cells, position - 1))"
    is_missing_sql = "array_contains(spec.missing_tokens, cell)"
    values_sql = f"transform({cells_sql}, cell -> if({is_missing_sql}, NULL, cell))"
    rows_sql = f"""transform(filter(body, line -> line.row_ord > header.row_ord),
                          line -> struct(line.row_ord AS row_ord, {values_sql} AS fields))"""
    lineage_cols = "ingestion_batch_id", "source", "source_file"
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(EXPORT_FIELDS)
    )
    exploded_df = exports_df.selectExpr(
        *lineage_cols, f"inline(if(status = 'loaded', {rows_sql}, NULL))"
    )
    return exploded_df.selectExpr(*lineage_cols, "row_ord", *field_exprs)


def build_load_report(exports_df: DataFrame) -> DataFrame:
    """Return one row per file with its detected format, status, header row, row count and error."""
    skipped_count_sql = "size(filter(head, line -> line.row_ord <= header.row_ord))"
    return exports_df.filter("part = 0").selectExpr(
        "ingestion_batch_id",
        "source_file",
        "file_format",
        "status",
        "int(header.row_ord) AS header_row",
        f"if(status = 'loaded', sheet_size - {skipped_count_sql}, 0) AS row_count",
        "if(status = 'unreadable', error, NULL) AS error",
    )


def header_drift(exports_df: DataFrame) -> DataFrame:
    """Report schema drift: one error per missing header and one warning per unmapped header."""

    def build_finding(
        kind: str, header: Column, column_number: Column, severity: str
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            header.alias("header"),
            column_number.alias("column_number"),
            lit(severity).alias("severity"),
        )

    def flag_if_unmapped(cell: Column, index: Column) -> Column:
        is_unmapped = cell.isNotNull() & (array_position("positions", index + 1) == 0)
        return when(
            is_unmapped,
            build_finding("unexpected", strip_whitespace(cell), index + 1, "warn"),
        )

    def flag_missing(name: Column) -> Column:
        return build_finding("missing", name, lit(0), "error")

    missing = transform(array_distinct("missing"), flag_missing)
    unexpected = array_compact(transform("header.cells", flag_if_unmapped))
    findings = inline(concat(missing, unexpected))
    return exports_df.filter("part = 0").select(
        "ingestion_batch_id", "source_file", findings
    )


def _lookup_source_spec(specs: Sequence[SourceSpec]) -> Column:
    settings = {
        spec.source: {
            "header_row": spec.header_row,
            "headers": [spec.headers.get(name) for name in EXPORT_FIELDS],
            "missing_tokens": spec.missing_tokens,
        }
        for spec in specs
    }
    spec_type = (
        "struct<header_row int, headers array<string>, missing_tokens array<string>>"
    )
    specs_by_source = from_json(lit(json.dumps(settings)), f"map<string, {spec_type}>")
    return try_element_at(specs_by_source, col("source"))


def _rightmost_position(header: Column) -> Column:
    reverse_position = array_position("found", header_key(header))
    return when(reverse_position > 0, size("found") + 1 - reverse_position).cast("int")
