"""Language identification using hyperdimensional embeddings (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram's vector binds (multiplies) its
letter vectors, each permuted by position, and a text's embedding bundles (sums) its n-gram vectors.
A language's prototype bundles the embeddings of its texts, and each text is assigned the language
with the highest cosine similarity.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sitewatch.llm.arrays import matrix_to_list_array, mix64
from sitewatch.llm.corpus import map_chunks, keep_ids, select_texts, exclude_ids
from sitewatch.operators.ranking import top_per_key
from sitewatch.session import materialize

UNDETERMINED = "und"
DIMENSIONS = 1024
NGRAM_SIZE = 3

# Limits the size of the prototypes, which every task holds in memory.
MAX_LANGUAGES = 2_000

# Sample each language in small strata so that no single task has to rank all of its ids.
_IDS_PER_STRATUM = 20

# Sum embeddings as fixed-point integers so that prototypes do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_NGRAM_BATCH_SIZE = 256


class Prototypes(NamedTuple):
    """Sorted language labels with one unit vector per language."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(docs: DataFrame, sample_per_language: int = 5_000) -> Prototypes:
    """Learn prototypes from ``text`` and ``lang``, using up to ``sample_per_language`` ids each.

    Ids are sampled by hash. Rows with a null language or no letters do not contribute.
    """
    labelled = select_texts(docs, "lang").where("lang IS NOT NULL")
    num_strata = math.ceil(sample_per_language / _IDS_PER_STRATUM)
    ids = labelled.selectExpr(
        "doc_id", "lang", f"pmod(hash(doc_id), {num_strata}) AS stratum"
    )
    sample_per_stratum = sample_per_language // num_strata
    sampled_ids = materialize(
        top_per_key(
            ids, ["lang", "stratum"], "xxhash64(doc_id)", sample_per_stratum, "draw"
        )
    )
    num_languages = sampled_ids.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} languages are more than the {MAX_LANGUAGES} supported"
        )
    sums = (
        map_chunks(
            keep_ids(labelled, sampled_ids),
            _sum_vectors_by_language,
            "lang string, sums array<long>",
        )
        .selectExpr("lang", "posexplode(sums) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .sum("value")
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    vectors = sums["sum(value)"].to_numpy().reshape(-1, DIMENSIONS)
    nonzero_rows = np.flatnonzero(vectors.any(axis=1))
    return Prototypes(
        sums["lang"].take(nonzero_rows * DIMENSIONS).to_pylist(),
        _l2_normalize(vectors[nonzero_rows]),
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a cosine similarity ``score`` in [0, 1] for each row.

    Predictions depend only on the text, which is never truncated, so duplicate rows and null ids
    are scored like any other row. Ties resolve to the first language. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if there are no prototypes. Empty input
    returns an empty result.
    """
    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(
        select_texts(docs), partial(_predict_language, prototypes), schema
    )


def filter_known_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float = 0.1
) -> DataFrame:
    """Keep the documents written in a learned language, preserving all columns.

    Rows with the same id are kept or dropped together. The default ``min_score`` is three standard
    deviations of the cosine similarity between unrelated embeddings.
    """
    predictions = identify_languages(docs, prototypes)
    return exclude_ids(
        docs, predictions.where(f"lang_pred = '{UNDETERMINED}' OR score < {min_score}")
    )


def embed_texts(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text, or a zero vector for a text without letters.

    N-grams are weighted by the square root of their count so that repeated words do not dominate.
    """
    letters, alphabet, text_indices = _extract_letters(texts)
    num_ngrams = max(len(letters) - NGRAM_SIZE + 1, 0)
    codes = np.zeros(num_ngrams, np.int64)
    for offset in range(NGRAM_SIZE):
        codes *= len(alphabet)
        codes += letters[offset : offset + num_ngrams]
    within_text = text_indices[:num_ngrams] == text_indices[NGRAM_SIZE - 1 :]
    ngram_indices, ngrams = pd.factorize(codes[within_text], size_hint=1 << 14)
    flat_indices = ngram_indices * len(texts) + text_indices[:num_ngrams][within_text]
    counts = np.bincount(flat_indices, minlength=len(ngrams) * len(texts)).reshape(
        -1, len(texts)
    )

    letter_bits = letter_vectors(alphabet)
    embeddings = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        # Integer weights sum exactly, so an embedding does not depend on other texts in the chunk.
        weights = np.rint(4 * np.sqrt(counts[batch], dtype=np.float32))
        embeddings += weights.T @ _bind_ngrams(letter_bits, ngrams[batch])
    return _l2_normalize(embeddings)


def letter_vectors(code_points: np.ndarray) -> np.ndarray:
    """Return each letter's pseudorandom vector as packed bits, derived from its code point."""
    words_per_vector = DIMENSIONS // 64
    return mix64(
        code_points[:, None] * words_per_vector + np.arange(words_per_vector)
    ).view(np.uint8)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return lowercased letters as alphabet indices, the alphabet, and each letter's text index.

    Each word is delimited by a single space on either side.
    """
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(point for point in unique_points if chr(point).isalpha())]
    )
    index_by_point = np.zeros(unique_points[-1] + 1, np.int32)
    index_by_point[alphabet] = np.arange(len(alphabet))
    letters = index_by_point.take(code_points)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    keep_mask = letters > 0
    keep_mask[1:] |= keep_mask[:-1] | (text_indices[1:] != text_indices[:-1])
    keep_mask[0] = True
    return letters[keep_mask], alphabet, text_indices[keep_mask]


def _bind_ngrams(letter_bits: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's bipolar vector, using XOR to multiply signs and rotation to permute."""
    ngram_bits = 0
    for offset in range(NGRAM_SIZE):
        ngrams, letter_indices = np.divmod(ngrams, len(letter_bits))
        ngram_bits = ngram_bits ^ np.roll(letter_bits[letter_indices], offset, axis=1)
    return (1 - 2 * np.unpackbits(ngram_bits, axis=1).view(np.int8)).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_vectors_by_language(chunk: pa.RecordBatch) -> dict:
    languages = chunk["lang"].dictionary_encode()
    sums = np.zeros((len(languages.dictionary), DIMENSIONS), np.int64)
    quantized = np.rint(embed_texts(chunk["text"]) * _FIXED_POINT_SCALE).astype(
        np.int64
    )
    np.add.at(sums, languages.indices.to_numpy(), quantized)
    return {"lang": languages.dictionary, "sums": matrix_to_list_array(sums)}


def _predict_language(prototypes: Prototypes, chunk: pa.RecordBatch) -> dict:
    labels = np.full(len(chunk), UNDETERMINED, object)
    scores = np.zeros(len(chunk))
    if prototypes.languages:
        vectors = embed_texts(chunk["text"])
        similarities = (vectors @ prototypes.vectors.T).round(9)
        has_letters = vectors.any(axis=1)
        labels[has_letters] = np.array(prototypes.languages, object)[
            similarities.argmax(axis=1)[has_letters]
        ]
        scores = similarities.max(axis=1).clip(0, 1)
    return {"doc_id": chunk["doc_id"], "lang_pred": labels, "score": scores}
