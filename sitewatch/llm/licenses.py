"""Detect license statements in texts by exact phrase match and template containment."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitewatch.llm.arrays import distinct
from sitewatch.llm.containment_join import TemplateIndex
from sitewatch.llm.corpus import iter_chunks, map_batches, map_chunks, select_texts
from sitewatch.llm.license_notices import PHRASES, TEMPLATES
from sitewatch.llm.words import (
    NOT_ALPHANUMERIC,
    split_words,
    find_text_indices,
    word_rule,
)

LabelledTexts = Sequence[tuple[str, str]]

# Limits the total size of the templates and phrases, which every task holds in memory.
MAX_TEMPLATE_CHARS = 16 << 20

FINDINGS_SCHEMA = """doc_id long, n_words long, phrases array<struct<start: long, label: string>>,
    blocks array<struct<start: long, stop: long, label: string, containment: double>>"""

_WORD_RULE = word_rule(NOT_ALPHANUMERIC)
_PREFILTER_SIZE = 1 << 18


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each row's phrase matches and template-matching blocks, as ``FINDINGS_SCHEMA``.

    Templates and phrases are (label, text) pairs. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased, and are indexed from 0. A block matches a template if it
    contains at least a ``threshold`` fraction of its distinct words, in any order. Blocks are at
    least twice as long as the template and overlap by half, so a notice always fits within one
    block regardless of its position or line breaks. Texts are read twice, once to count words and
    once for the containment join, and are never shuffled.

    Texts are scanned in full regardless of length, and null texts have no words. Duplicate rows and
    null ids are scanned like any other row. Empty input returns an empty result.
    """
    if sum(len(text) for _, text in (*templates, *phrases)) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of wording at a time"
        )
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    texts = select_texts(docs)
    scanner = _LicenseScanner(templates, phrases)
    counts = map_batches(
        texts.select("text"), scanner.count_words, "word long, uses long"
    )
    totals = counts.groupBy("word").sum("uses").toArrow()
    frequencies = np.zeros(len(scanner.vocabulary), np.int64)
    frequencies[totals["word"].to_numpy()] = totals["sum(uses)"].to_numpy()
    scanner.index_templates(frequencies, threshold)
    return map_chunks(texts, scanner.scan, FINDINGS_SCHEMA)


class _LicenseScanner:
    """Phrase and template matcher shipped to each task.

    Template matching skips out-of-vocabulary words, since they cannot contribute to containment.
    """

    def __init__(self, templates: LabelledTexts, phrases: LabelledTexts):
        self.templates = _hash_labelled_texts(templates)
        self.phrases = _hash_labelled_texts(phrases)
        template_words = [
            np.zeros(0, np.uint64),
            *(words for _, words in self.templates),
        ]
        self.vocabulary = distinct(np.concatenate(template_words))
        self.sieve = np.zeros(_PREFILTER_SIZE, bool)
        self.sieve[self.vocabulary % _PREFILTER_SIZE] = True
        self.ranks, self.by_stride = None, {}

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each vocabulary word in a partition."""
        counts = np.zeros(len(self.vocabulary), np.int64)
        for chunk in iter_chunks(batches):
            _, vocab_indices = self._look_up(
                split_words(chunk["text"], _WORD_RULE).hashes()
            )
            counts += np.bincount(vocab_indices, minlength=len(counts))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    def index_templates(self, frequencies: np.ndarray, threshold: float) -> None:
        """Rank words by frequency and build one template index per block size."""
        self.ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        templates_by_stride = {}
        for label, words in self.templates:
            tokens = self.ranks[np.searchsorted(self.vocabulary, words)]
            templates_by_stride.setdefault(
                1 << (len(words) - 1).bit_length(), []
            ).append((label, tokens))
        for stride, templates in templates_by_stride.items():
            labels, token_sets = zip(*templates)
            self.by_stride[stride] = labels, TemplateIndex(
                token_sets, len(self.ranks), threshold
            )

    def scan(self, chunk: pa.RecordBatch) -> dict:
        """Return the phrase and template matches for a chunk of texts."""
        words = split_words(chunk["text"], _WORD_RULE)
        hashes = words.hashes()
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.bounds),
            "phrases": _group_by_text(self._phrases(hashes, words.bounds), len(chunk)),
            "blocks": _group_by_text(self._blocks(hashes, words.bounds), len(chunk)),
        }

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of in-vocabulary words and their vocabulary indices."""
        positions = np.flatnonzero(
            self.sieve[hashes.view(np.int64) & (_PREFILTER_SIZE - 1)]
        )
        vocab_indices = np.searchsorted(self.vocabulary, hashes[positions])
        in_vocab = self.vocabulary.take(vocab_indices, mode="clip") == hashes[positions]
        return positions[in_vocab], vocab_indices[in_vocab]

    def _phrases(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        for label, phrase in self.phrases:
            starts = np.flatnonzero(hashes == phrase[0])
            starts = starts[
                starts + len(phrase) <= bounds[find_text_indices(bounds, starts) + 1]
            ]
            starts = starts[
                (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            text_indices = find_text_indices(bounds, starts)
            for text_index, start in zip(
                text_indices.tolist(), (starts - bounds[text_indices]).tolist()
            ):
                yield text_index, (start, label)

    def _blocks(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        positions, vocab_indices = self._look_up(hashes)
        tokens = self.ranks[vocab_indices]
        text_starts = np.repeat(
            bounds[:-1], np.diff(np.searchsorted(positions, bounds))
        )
        for stride, (labels, index) in self.by_stride.items():
            # Blocks are keyed by start position. Each word is in the two most recently started.
            latest_starts = positions - ((positions - text_starts) & (stride - 1))
            block_starts = np.concatenate(
                [latest_starts, np.maximum(latest_starts - stride, text_starts)]
            )
            matches = index.join(block_starts, np.tile(tokens, 2))
            for start, template_id, containment in zip(
                *(column.tolist() for column in matches)
            ):
                text_index = find_text_indices(bounds, start)
                text_start, text_end = bounds[text_index : text_index + 2].tolist()
                stop = min(start + 2 * stride, text_end)
                yield text_index, (
                    start - text_start,
                    stop - text_start,
                    labels[template_id],
                    containment,
                )


def _hash_labelled_texts(labelled_texts: LabelledTexts) -> list[tuple[str, np.ndarray]]:
    hashed = [
        (label, split_words(pa.array([text]), _WORD_RULE).hashes())
        for label, text in labelled_texts
    ]
    return [(label, words) for label, words in hashed if len(words)]


def _group_by_text(
    findings: Iterator[tuple[int, tuple]], num_texts: int
) -> list[list[tuple]]:
    findings_by_text = [[] for _ in range(num_texts)]
    for text_index, finding in sorted(findings):
        findings_by_text[text_index].append(finding)
    return findings_by_text
