"""Word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from sitewatch.llm.arrays import sizes_to_offsets, distinct, mix64
from sitewatch.llm.words import WHITE_SPACE, split_words, window_hashes, word_rule

_WORD_RULE = word_rule(WHITE_SPACE)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = split_words(texts, _WORD_RULE)
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    offsets = sizes_to_offsets(counts + padding)
    starts, shingles = window_hashes(padded, offsets, width)
    sets = [
        distinct(hashes)
        for hashes in np.split(shingles, np.searchsorted(starts, offsets[1:-1]))
    ]
    return np.concatenate(sets), sizes_to_offsets([len(hashes) for hashes in sets])


def compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` MinHash values for each non-empty set beginning at ``starts``."""
    values = (shingles >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    return np.stack(minhashes, axis=1)
