"""Vectorized word tokenization and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sitewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    span_indices,
    expand_runs,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_rule(separators: bytes, lower_case: bool = True) -> bytes:
    """Build a byte translation table for ``split_words``.

    The table maps the ASCII ``separators`` to spaces and optionally lowercases A-Z.
    """
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


class Words(NamedTuple):
    """Tokenized texts as spans of a shared buffer. ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def heads(self, size: int | np.ndarray) -> np.ndarray:
        """Pack the first ``size`` bytes of each word (at most 8) into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx, block_idx = expand_runs(extra_block_counts)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * (block_idx + 1)
        blocks = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        block_hashes = mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Split texts into words using a ``word_rule`` table. Null texts produce no words."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]).translate(rule), np.uint8)
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return Words(
        data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
    )


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start index and hash of every ``width``-word n-gram within a single text."""
    window_count = max(len(hashes) - width + 1, 0)
    combined = np.full(window_count, width, np.uint64)
    for i in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[i : i + window_count]
    starts = span_indices(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    return starts, mix64(combined[starts])


def find_text_indices(offsets: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each word."""
    return np.searchsorted(offsets, word_indices, "right") - 1
