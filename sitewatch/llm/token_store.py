"""Store a corpus as a single token id stream in grammar-compressed shards with random access.

A store is a directory of Parquet files, range-partitioned by ``doc_id``, with one row per shard:

- ``part`` and ``offset``: the partition index and the shard's token offset within that partition
- ``n_tokens``, ``doc_ids`` and ``doc_tokens``: the shard size, document ids and document sizes
- ``grammars``: the token ids as a serialized ``grammar.Grammar``, or several above ``MAX_TOKENS``

Spark writes the files, so any file system works and a failed task leaves no partial shard.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    expr,
    spark_partition_id,
    xxhash64,
)

from sitewatch.llm.arrays import to_list_array, sizes_to_offsets
from sitewatch.llm.corpus import (
    ddl_to_arrow_schema,
    iter_chunks,
    map_batches,
    select_texts,
)
from sitewatch.llm.encoding import Encoder
from sitewatch.llm.grammar import MAX_TOKENS, Grammar, compress
from sitewatch.sources import filesystem

SHARDS_SCHEMA = """part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    grammars array<struct<alphabet: binary, left: binary, right: binary, lengths: binary,
                          sequence: binary>>"""

# Rows are large, so Parquet must check its buffer size after every row instead of every 100 rows.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 18,
) -> None:
    """Tokenize each text, append ``end_id`` and write to a new directory in ``doc_id`` order.

    A shard is closed at the first document boundary at or after ``shard_tokens`` tokens.
    ``tokenizer_file`` only needs to exist on the driver.

    Null or empty texts are stored as just ``end_id``, and texts are never truncated. Null document
    ids sort last. Rows with duplicate ids are all stored, ordered by text hash. Empty input
    produces an empty store.
    """
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": Path(tokenizer_file).read_text("utf-8")}
    )
    schema = ddl_to_arrow_schema(SHARDS_SCHEMA)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["tokenizer"])
        for chunk in iter_chunks(batches):
            ids, offsets = state["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            split_indices = offsets[1:-1] + np.arange(1, len(chunk))
            yield from zip(
                chunk["doc_id"].to_pylist(), np.split(terminated_ids, split_indices)
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard_docs in _group_into_shards(tokenize(batches), shard_tokens):
            shard = _build_shard(shard_docs) | {"offset": offset}
            offset += shard["n_tokens"]
            yield pa.RecordBatch.from_pylist([shard], schema)

    order = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_docs = (
        select_texts(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    shards = map_batches(sorted_docs, build_shards, SHARDS_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's shards, adding each shard's global token offset as ``start``."""
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(filesystem.literal(path))
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # The unpartitioned window is cheap: there is only one row per write task.
    offsets = part_sizes.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS start"
    )
    return shards.join(broadcast(offsets), "part").withColumn(
        "start", expr("start + offset")
    )


def read_documents(
    spark: SparkSession,
    path: str,
    transform: Callable[[np.ndarray], object] = lambda ids: ids,
    column_ddl: str = "ids array<long>",
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and token ids, including the end id.

    To return a value derived from the token ids instead, pass ``transform`` and declare its output
    column in ``column_ddl``.
    """
    ddl = f"doc_id long, start long, n_tokens long, {column_ddl}"
    schema = ddl_to_arrow_schema(ddl)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = sizes_to_offsets(shard["doc_tokens"])
            token_arrays = np.split(
                _decompress_range(shard, 0, shard["n_tokens"]), offsets[1:-1]
            )
            metadata = (
                shard["doc_ids"],
                shard["start"] + offsets[:-1],
                shard["doc_tokens"],
            )
            yield pa.record_batch(
                [*metadata, [transform(ids) for ids in token_arrays]], schema=schema
            )

    return read_shards(spark, path).mapInArrow(decode, ddl)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Shards are located from their sizes alone, so Parquet can skip the grammars of all other shards.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offset = max(start - shard["start"], 0)
            ids = _decompress_range(
                shard, offset, min(stop - shard["start"], shard["n_tokens"])
            )
            list_array = to_list_array(ids.astype(np.int64), [0, len(ids)])
            yield pa.record_batch(
                {"start": [shard["start"] + offset], "ids": list_array}
            )

    overlaps = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    shards = read_shards(spark, path).filter(overlaps)
    first, last = shards.selectExpr(
        "min((part, offset))", "max((part, offset))"
    ).first()
    pruned_shards = shards.filter(
        _shard_range_predicate(first, last) if first else "false"
    )
    return pruned_shards.mapInArrow(decode, "start long, ids array<long>")


def _shard_range_predicate(first: Row, last: Row) -> str:
    """Build a pushdown-compatible predicate for the shards from ``first`` to ``last`` inclusive."""
    return f"""(part > {first.part} OR part = {first.part} AND offset >= {first.offset})
           AND (part < {last.part} OR part = {last.part} AND offset <= {last.offset})"""


def _group_into_shards(
    documents: Iterator[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard_docs, token_count = [], 0
    for doc_id, ids in documents:
        shard_docs.append((doc_id, ids))
        token_count += len(ids)
        if token_count >= shard_tokens:
            yield shard_docs
            shard_docs, token_count = [], 0
    if shard_docs:
        yield shard_docs


def _build_shard(documents: list[tuple[int | None, np.ndarray]]) -> dict:
    doc_ids, token_arrays = zip(*documents)
    ids = np.concatenate(token_arrays)
    blocks = np.split(ids, range(MAX_TOKENS, len(ids), MAX_TOKENS))
    return {
        "n_tokens": len(ids),
        "doc_ids": doc_ids,
        "doc_tokens": [len(tokens) for tokens in token_arrays],
        "grammars": [compress(block).to_bytes() for block in blocks],
    }


def _decompress_range(shard: dict, start: int, stop: int) -> np.ndarray:
    blocks = []
    for offset in range(start - start % MAX_TOKENS, stop, MAX_TOKENS):
        grammar = Grammar.from_bytes(shard["grammars"][offset // MAX_TOKENS])
        blocks.append(
            grammar.expand(max(start - offset, 0), min(stop - offset, MAX_TOKENS))
        )
    return np.concatenate(blocks)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
