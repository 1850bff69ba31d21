"""Toxicity scoring with a convolutional classifier and per-language threshold calibration."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from sitewatch.llm import text_cnn
from sitewatch.llm.corpus import iter_chunks, map_chunks, select_texts
from sitewatch.llm.shingles import shingle_sets
from sitewatch.operators.joins import lookup, union_all
from sitewatch.operators.ranking import first_per_key
from sitewatch.session import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

_SHINGLE_WORDS = 3
_SKETCH_SIZE = 16


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 6_000,
    sample_bytes: int = 32 << 20,
    seed: int = 0,
) -> text_cnn.TextCnn:
    """Train the classifier on full texts. ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    Sampling is hash-based: up to ``sample_per_label`` ids per label, capped at ``sample_bytes`` in
    total. Near-duplicates count once. Null labels and ids are ignored, null texts are treated as
    empty, and ids with conflicting labels are treated as toxic.
    """
    hashed_labels = _deduplicate_labels(labels).withColumn(
        "lot", xxhash64("doc_id", lit(seed))
    )
    by_label = (hashed_labels.filter(f"toxic = {value}") for value in (0, 1))
    sampled_ids = union_all(
        *(ids.orderBy("lot").limit(sample_per_label) for ids in by_label)
    )
    sample = materialize(
        select_texts(docs)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("lot", "toxic")
        .agg(expr("coalesce(max(text), '') AS text"))
        .withColumn("size", octet_length("text"))
    ).filter(f"size <= {sample_bytes}")
    cumulative_sizes = sample.selectExpr(
        "lot", "sum(size) OVER (ORDER BY lot) AS filled"
    )
    cutoff_hash = (
        cumulative_sizes.filter(f"filled <= {sample_bytes}")
        .agg(F.max("lot"))
        .first()[0]
    )
    examples = sample.filter(col("lot") <= lit(cutoff_hash)).toArrow().sort_by("lot")
    return text_cnn.train(*_deduplicate_examples(examples), seed)


def score_toxicity(docs: DataFrame, model: text_cnn.TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` in [0, 1] per row, based only on the text."""
    ddl = "doc_id long, lang string, score double"
    return map_chunks(select_texts(docs, "lang"), partial(_score_chunk, model), ddl)


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the F1-maximizing ``threshold`` and its ``f1`` per ``lang``, using all labelled rows.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_examples`` of
    either label are omitted.
    """
    bin_expr = f"least(floor(score * {THRESHOLD_STEPS}), {THRESHOLD_STEPS - 1}) AS step"
    histogram = (
        lookup(scores, _deduplicate_labels(labels), "doc_id", "inner")
        .groupBy("lang", expr(bin_expr))
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("texts"))
    )
    threshold_grid = explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    f1 = "try_divide(2 * sum(if(step >= bar, toxic, 0)), sum(toxic + if(step >= bar, texts, 0)))"
    candidates = (
        histogram.withColumn("bar", threshold_grid)
        .groupBy("lang", "bar")
        .agg(
            expr(f"{f1} AS f1"),
            expr("least(sum(toxic), sum(texts - toxic)) AS examples"),
        )
        .filter(f"examples >= {min_examples}")
    )
    order = f"f1 DESC, abs(bar - {DEFAULT_THRESHOLD * THRESHOLD_STEPS}), bar"
    best = first_per_key(candidates, "lang", order)
    return best.selectExpr("lang", f"bar / {THRESHOLD_STEPS} AS threshold", "f1")


def detect_toxicity(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``flagged`` per row.

    Language affects only the threshold, not the score. Null languages and those with too few labels
    use the default threshold. Texts are never truncated, null texts are scored as empty, and
    duplicate rows and null ids are scored normally. If either class is missing from the training
    data, all scores are equal. Empty input produces empty output.
    """
    scores = materialize(score_toxicity(docs, fit_toxicity(docs, labels, **fit_kwargs)))
    thresholds = materialize(calibrate_thresholds(scores, labels).drop("f1"))
    with_thresholds = lookup(scores, thresholds, "lang").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("flagged", expr("score >= threshold"))


def _deduplicate_examples(examples: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels, dropping near-duplicates of earlier examples with the same label.

    Otherwise, many copies of one toxic text would make its harmless words look toxic.
    """
    features = []
    labels = []
    seen = {0: set(), 1: set()}
    for chunk in iter_chunks(examples.to_batches()):
        shingles, offsets = shingle_sets(chunk["text"], _SHINGLE_WORDS)
        sketches = (
            set(hashes[:_SKETCH_SIZE].tolist())
            for hashes in np.split(shingles, offsets[1:-1])
        )
        chunk_features = text_cnn.word_features(chunk["text"])
        for doc_features, label, sketch in zip(
            chunk_features, chunk["toxic"].to_pylist(), sketches
        ):
            if 2 * len(sketch & seen[label]) <= len(sketch):
                features.append(doc_features)
                labels.append(label)
                seen[label] |= sketch
    return features, np.array(labels)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _score_chunk(model: text_cnn.TextCnn, chunk: pa.RecordBatch) -> dict:
    scores = model.predict(text_cnn.word_features(chunk["text"]))
    return {"doc_id": chunk["doc_id"], "lang": chunk["lang"], "score": scores}
