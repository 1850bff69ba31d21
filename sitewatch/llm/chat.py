"""Format multimodal conversations as training text with a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, lit, make_valid_utf8, struct

from sitewatch.llm.chat_template import ChatTemplate, ConversationFlattener, TokenCosts
from sitewatch.llm.corpus import ddl_to_arrow_schema

# Only ``kind`` is required; a table may omit the fields that its parts do not use.
PARTS_SCHEMA = """array<struct<kind: string, text: string, uri: string,
                        width: int, height: int, seconds: double, pages: int>>"""

SEGMENTS_SCHEMA = """conv_id long, block long, piece int, n_turns long, n_tokens long, text string,
    loss_spans array<struct<start: long, stop: long>>,
    attachments array<struct<number: int, kind: string, uri: string, start: long, tokens: long>>"""

DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long"""

_BATCH_ROWS = 256


def text_parts(text_col: str) -> Column:
    """Wrap a text column in a single-element ``parts`` array, replacing invalid UTF-8."""
    return array(
        struct(lit("text").alias("kind"), make_valid_utf8(text_col).alias("text"))
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    trained_roles: Iterable[str] = ("assistant",),
    block_turns: int = 256,
    piece_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into ``SEGMENTS_SCHEMA`` rows.

    ``loss_spans`` are code point ranges of ``trained_roles`` text, excluding markers and placeholders.
    ``n_tokens`` counts each marker as one token and each attachment at its expanded size.

    A typical conversation yields one segment. Longer ones are split into segments ordered by
    ``block`` (nulls last) and ``piece``. Blocks of ``block_turns`` turn numbers are distributed across
    tasks, and a piece ends after the turn that reaches ``piece_chars``. Turns are never split.

    Null turn numbers sort last, and ties are broken by role, then content. Duplicate rows are kept.
    A null role, text or parts list is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output.
    """
    make_flattener = partial(
        ConversationFlattener, template, costs, frozenset(trained_roles)
    )

    def build_segments(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, block_rows in groupby(rows, itemgetter("conv_id", "block")):
            piece, flattener = 0, make_flattener()
            for row in block_rows:
                if flattener.turns and flattener.length >= piece_chars:
                    yield *key, piece, *_to_segment_row(flattener)
                    piece, flattener = piece + 1, make_flattener()
                flattener.visit_turn(row["role"], row["parts"])
            yield *key, piece, *_to_segment_row(flattener)

    blocks_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"turn DIV {block_turns} AS block",
        "turn",
        "make_valid_utf8(role) AS role",
        "parts",
    ).repartition("conv_id", "block")
    sort_cols = "conv_id", "block", "turn", "role", "parts"
    return _map_partition_rows(
        blocks_df.sortWithinPartitions(*sort_cols), build_segments, SEGMENTS_SCHEMA
    )


def digest_conversations(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse segments into ``DIGESTS_SCHEMA`` rows for reconciliation with the source turns.

    ``turns_sha256`` hashes each turn's newline-terminated role and text, and ``loss_sha256`` hashes
    the unescaped text in the loss spans. Segments are hashed incrementally to bound memory use.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
            for row in conversation:
                for role, text in template.read_turns(row["text"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss_spans"]:
                    text = template.unescape(row["text"][span["start"] : span["stop"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
                formatted_chars += len(row["text"])
                n_tokens += row["n_tokens"]
                n_attachments += len(row["attachments"])
            digest_fields = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
            )
            yield conv_id, *digest_fields, formatted_chars, n_tokens, n_attachments

    sort_cols = "conv_id", asc_nulls_last("block"), "piece"
    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(*sort_cols)
    return _map_partition_rows(sorted_df, compute_digests, DIGESTS_SCHEMA)


def _to_segment_row(flattener: ConversationFlattener) -> tuple:
    return (
        flattener.turns,
        flattener.tokens,
        "".join(flattener.pieces),
        flattener.loss_spans,
        flattener.attachments,
    )


def _map_partition_rows(df: DataFrame, transform, ddl: str) -> DataFrame:
    """Apply ``transform`` to each partition. It receives row dicts in order and yields tuples."""
    row_type = pa.struct(ddl_to_arrow_schema(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for row in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        for output_rows in batched(transform(input_rows), _BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, ddl)
