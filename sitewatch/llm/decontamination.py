"""Detect benchmark questions in a corpus, verbatim or with different numbers, names and units."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from sitewatch.llm.arrays import to_list_array, sizes_to_offsets, span_indices
from sitewatch.llm.bloom import BloomFilter
from sitewatch.llm.canonical_form import NEW_NAME, UNBOUND, Canonicaliser
from sitewatch.llm.corpus import map_chunks, select_texts, exclude_ids
from sitewatch.llm.words import find_text_indices, window_hashes
from sitewatch.operators.joins import lookup
from sitewatch.session import materialize

# Items with fewer words than this would match unrelated text by chance.
MIN_ITEM_WORDS = 4

# Matches up to this many words apart merge into one passage, so a small edit cannot hide a leak.
MAX_GAP_WORDS = 8

_WINDOWS_SCHEMA = """doc_id long, start long, stop long, text_words long, width int, hash long,
    verbatim boolean, links array<int>"""

# A value repeated in the benchmark item must repeat at the same distance in the document window,
# and a name that is new in the item must also be new in the window.
_SLOTS_MATCH_SQL = f"""forall(
    transform(item_links, (link, at) ->
        link = {UNBOUND} OR link = links[at] OR (link = {NEW_NAME} AND links[at] > at)),
    agrees -> agrees)"""


def find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Return each leaked passage's ``doc_id``, word range ``start`` to ``stop`` and match details.

    ``benchmark`` must have ``item_id`` and ``text``. Windows of ``window`` words are hashed twice:
    verbatim, ignoring case and punctuation, and as templates, which must be at least half literal.
    A passage is leaked if ``matched_words`` reaches ``min_words``, or the full length of a shorter
    item. It is ``verbatim`` if it meets that threshold without template matches; otherwise all its
    slots must be filled consistently with the item's. ``item_ids`` holds the lowest matching item
    id of each window.

    A size-bounded Bloom filter prunes windows during the scan, so only candidates are shuffled.
    """
    reader = Canonicaliser()
    item_windows = materialize(
        _build_benchmark_windows(benchmark, reader, window, min_words)
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    bloom_filter = BloomFilter.of(item_windows, "hash", sum(counts_by_width.values()))
    scan = partial(
        _extract_windows, reader, sorted({window, *counts_by_width}), bloom_filter
    )
    candidates = map_chunks(select_texts(docs), scan, _WINDOWS_SCHEMA).drop(
        "width", "text_words"
    )
    hits = lookup(candidates, item_windows, "hash", "inner").withColumn(
        "consistent", expr(_SLOTS_MATCH_SQL)
    )
    return _merge_hits_into_passages(
        hits.groupBy("doc_id", "start", "stop", "hash", "verbatim").agg(
            expr("any(consistent) AS consistent"),
            expr("min(item_id) FILTER (WHERE consistent) AS item_id"),
            F.min("needed").alias("needed"),
        )
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and a summary of leaked passages for each input row.

    A document is ``reparameterised`` if any of its passages matched only as a template. Texts are
    searched in full regardless of length, and null or empty texts are never contaminated. Rows with
    the same id, including null, get the same result. Duplicate benchmark items count once, and
    items that are null or shorter than ``MIN_ITEM_WORDS`` never match. An empty benchmark flags
    nothing, and empty input returns an empty result.
    """
    leaks = (
        find_leaked_passages(docs, benchmark, **settings)
        .groupBy("doc_id")
        .agg(
            F.sum("matched_words").alias("matched_words"),
            expr("NOT every(verbatim) AS reparameterised"),
            expr("min(array_min(item_ids)) AS first_item"),
        )
    )
    return lookup(
        select_texts(docs).select("doc_id"), leaks, "doc_id", match_nulls=True
    ).selectExpr(
        "doc_id",
        "matched_words IS NOT NULL AS contaminated",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(reparameterised, false) AS reparameterised",
        "first_item",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the documents flagged by ``find_leaked_passages``, preserving all columns."""
    return exclude_ids(docs, find_leaked_passages(docs, benchmark, **settings))


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge each document's nearby hits into passages and keep those that qualify as leaks.

    A window repeated within a passage counts only once towards ``matched_words``.
    """
    window_spec = "PARTITION BY doc_id ORDER BY start, stop, hash"
    preceding_rows = f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_passage_start = f"start > reached + {MAX_GAP_WORDS}"
    passage_hits = (
        hits.selectExpr(
            "*",
            f"max(stop) OVER {preceding_rows} AS reached",
            f"max(if(verbatim, stop, NULL)) OVER {preceding_rows} AS reached_verbatim",
        )
        .selectExpr(
            "*", f"count_if({is_passage_start}) OVER ({window_spec}) AS passage"
        )
        .selectExpr(
            "*", "start = min(start) OVER (PARTITION BY doc_id, passage, hash) AS fresh"
        )
    )
    coverage_sql = "sum(if({}, greatest(stop - greatest(start, {}), 0), 0))".format
    passages = passage_hits.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        expr(f"{coverage_sql('fresh', 'reached')} AS matched_words"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
        expr(
            f"{coverage_sql('fresh AND verbatim', 'reached_verbatim')} >= min(needed) AS verbatim"
        ),
        expr(
            f"{coverage_sql('fresh', 'reached')} >= min(needed) AND every(consistent) AS fits"
        ),
    )
    return passages.filter("verbatim OR fits").drop("passage", "fits")


def _build_benchmark_windows(
    benchmark: DataFrame, reader: Canonicaliser, window: int, min_words: int
) -> DataFrame:
    """Return the benchmark's windows, deduplicated by hash, width and slot pattern."""
    texts = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    widths = range(min(MIN_ITEM_WORDS, window), window + 1)
    windows = map_chunks(
        texts, partial(_extract_windows, reader, widths, None), _WINDOWS_SCHEMA
    )
    return windows.groupBy("hash", "width", col("links").alias("item_links")).agg(
        F.min("doc_id").alias("item_id"),
        least(F.min("text_words"), lit(min_words)).alias("needed"),
    )


def _extract_windows(
    reader: Canonicaliser,
    widths: Sequence[int],
    sieve: BloomFilter | None,
    chunk: pa.RecordBatch,
) -> dict:
    """Extract the document windows that pass the Bloom filter ``sieve``.

    If ``sieve`` is None, the texts are treated as benchmark items. An item only yields windows of
    the maximum width, or a single window spanning the whole item if it is shorter.
    """
    word_hashes, word_bounds, template = reader.read(chunk["text"])
    slot_offsets = sizes_to_offsets(template.is_slot)
    representations = (True, word_hashes, word_bounds), (
        False,
        template.symbols,
        template.bounds,
    )
    batches = []
    for verbatim, symbols, bounds in representations:
        lengths = np.diff(bounds)
        for width in widths:
            positions, hashes = window_hashes(symbols, bounds, width)
            if sieve:
                keep_mask = sieve.may_hold(hashes)
            else:
                keep_mask = (lengths[find_text_indices(bounds, positions)] == width) | (
                    width == widths[-1]
                )
            positions = positions[keep_mask]
            hashes = hashes[keep_mask]
            start, stop = positions, positions + width
            if not verbatim:
                slot_counts = slot_offsets[positions + width] - slot_offsets[positions]
                is_informative = (slot_counts > 0) & (2 * slot_counts <= width)
                positions = positions[is_informative]
                hashes = hashes[is_informative]
                start = template.firsts[positions]
                stop = template.firsts[positions + width]
            text_indices = find_text_indices(bounds, positions)
            link_counts = np.full(len(positions), 0 if verbatim else width)
            columns = {
                "doc_id": chunk["doc_id"].take(text_indices),
                "start": start - word_bounds[text_indices],
                "stop": stop - word_bounds[text_indices],
                "text_words": lengths[text_indices],
                "width": np.full(len(positions), width, np.int32),
                "hash": hashes.view(np.int64),
                "verbatim": np.full(len(positions), verbatim),
                "links": to_list_array(
                    template.links[span_indices(positions, link_counts)],
                    sizes_to_offsets(link_counts),
                ),
            }
            batches.append(pa.record_batch(columns))
    combined = pa.concat_batches(batches)
    return dict(zip(combined.column_names, combined.columns))
