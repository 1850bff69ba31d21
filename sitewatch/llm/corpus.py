"""Document DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitewatch.llm.arrays import sizes_to_offsets
from sitewatch.operators.joins import broadcast_if_small
from sitewatch.session import materialize

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
CHUNK_ROWS = 256

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def select_texts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, and ``text`` and ``extra_cols`` as valid UTF-8 strings."""
    string_cols = (
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("text", *extra_cols)
    )
    return docs_df.select(col("doc_id").cast("long"), *string_cols)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size and row count. An oversized text gets its own chunk."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def map_batches(
    texts_df: DataFrame, transform: Callable[[Iterator], Iterator], ddl: str
) -> DataFrame:
    """Apply ``mapInArrow``, first setting the session's Arrow batch byte limit if it is unset.

    Spark defaults to 10,000 rows per batch, and both the JVM and Python retain peak-size buffers.
    """
    if texts_df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        texts_df.sparkSession.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    return texts_df.mapInArrow(transform, ddl)


def map_chunks(
    texts_df: DataFrame, transform: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply ``transform``, which returns a dict of columns, to each chunk without a shuffle."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(transform(chunk), schema)
            for chunk in iter_chunks(batches)
        )

    return map_batches(texts_df, process_partition, ddl)


def keep_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids_df``, broadcast if small to avoid a text shuffle."""
    return _filter_by_ids(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids_df``, broadcast if small to avoid a text shuffle."""
    return _filter_by_ids(docs_df, ids_df, "left_anti")


def _filter_by_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids_df = materialize(ids_df.select("doc_id").distinct())
    return docs_df.join(
        broadcast_if_small(ids_df, ids_df),
        docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]),
        how,
    )
