"""Decode workbooks in parallel. Workbooks are not splittable, so the unit of work is a file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sitewatch.sources.cells import cells_to_rows
from sitewatch.sources.xls import xls_cells
from sitewatch.sources.xlsx import xlsx_cells

XLSX, XLS = "xlsx", "xls"
ALL_FORMATS = (XLSX, XLS)

# Leading magic bytes for each file format.
SIGNATURES = {XLSX: b"PK", XLS: bytes.fromhex("D0CF11E0A1B11AE1")}

ROWS_PER_PART = 2000

_ROWS_TYPE = pa.list_(
    pa.struct([("row_ord", pa.int64()), ("cells", pa.list_(pa.string()))])
)
_PART_TYPE = pa.struct(
    [
        ("part", pa.int32()),
        ("error", pa.string()),
        ("sheet_size", pa.int64()),
        ("head", _ROWS_TYPE),
        ("body", _ROWS_TYPE),
    ]
)


def has_signature(file_format: str) -> Column:
    """Check ``content`` for the format's magic bytes, since file extensions are unreliable."""
    signature = SIGNATURES[file_format]
    return expr(f"substr(content, 1, {len(signature)}) = X'{signature.hex()}'")


def detect_format() -> Column:
    """Detect the format of ``content``: XLSX for a ZIP archive, otherwise XLS."""
    return when(has_signature(XLSX), XLSX).otherwise(XLS)


def decode_workbooks(files_df: DataFrame, head_rows: Column) -> DataFrame:
    """Replace each file's ``content`` with its decoded first sheet, split into numbered parts.

    ``body`` holds a part's rows and ``sheet_size`` is the sheet's total row count. ``head``
    repeats the rows up to row number ``head_rows`` in every part, so each part can be
    parsed without a shuffle. An unreadable file produces a single part with ``error`` set.
    """
    metadata_schema = files_df.drop("content").schema
    metadata_cols = metadata_schema.fieldNames()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, parts, buffered_rows = [], [], 0
            for file_index, (content, head_limit) in enumerate(
                zip(batch["content"], batch["head_rows"])
            ):
                for part in _decode_parts(
                    content.as_py() or b"", head_limit.as_py() or 0
                ):
                    file_indices.append(file_index)
                    parts.append(part)
                    buffered_rows += len(part["body"])
                    if buffered_rows >= ROWS_PER_PART:
                        yield _to_record_batch(
                            batch.select(metadata_cols).take(file_indices), parts
                        )
                        file_indices, parts, buffered_rows = [], [], 0
            if parts:
                yield _to_record_batch(
                    batch.select(metadata_cols).take(file_indices), parts
                )

    output_schema = StructType(
        [*metadata_schema, *from_arrow_schema(pa.schema(_PART_TYPE))]
    )
    return files_df.withColumn("head_rows", head_rows).mapInArrow(
        decode_partition, output_schema
    )


def scan_workbooks(files_df: DataFrame, file_format: str) -> DataFrame:
    """Return the non-empty sheet rows, as text cells, of each readable file in the given format."""
    matching_df = files_df.where(has_signature(file_format)).select(
        "source_file", "content"
    )
    return decode_workbooks(matching_df, lit(0)).selectExpr(
        "source_file", "inline(body)"
    )


def _decode_parts(content: bytes, head_rows: int) -> Iterator[dict]:
    read_cells = xlsx_cells if content.startswith(SIGNATURES[XLSX]) else xls_cells
    try:
        rows, error = cells_to_rows(read_cells(content)), None
    except MemoryError:
        raise
    except Exception as exc:
        # A corrupt file can raise any exception and must not block the other files.
        rows, error = [], ascii(exc)
    head = [row for row in rows[: max(head_rows, 0)] if row[0] <= head_rows]
    for part, start in enumerate(range(0, max(len(rows), 1), ROWS_PER_PART)):
        body = rows[start : start + ROWS_PER_PART]
        yield {
            "part": part,
            "error": error,
            "sheet_size": len(rows),
            "head": head,
            "body": body,
        }


def _to_record_batch(metadata: pa.RecordBatch, parts: list[dict]) -> pa.RecordBatch:
    decoded = pa.RecordBatch.from_struct_array(pa.array(parts, _PART_TYPE))
    column_names = metadata.schema.names + decoded.schema.names
    return pa.RecordBatch.from_arrays(metadata.columns + decoded.columns, column_names)
