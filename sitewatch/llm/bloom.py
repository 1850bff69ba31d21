"""A Bloom filter over 64-bit hashes, built with Spark for vectorized lookups in tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Cap the filter at 16 MB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 1 << 21

# Each key sets three bits in one word, selected by the hash bits at these offsets.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter for membership tests with no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_keys: int) -> "BloomFilter":
        """Build a filter from a column of well-mixed hashes, sized for ``expected_keys``."""
        num_words = min(1 << (4 * expected_keys).bit_length(), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _SHIFTS
        )
        grouped = df.groupBy(expr(f"{column} & {num_words - 1} AS place"))
        word_table = grouped.agg(expr(f"bit_or({mask_sql}) AS word")).toArrow()
        words = np.zeros(num_words, np.int64)
        words[word_table["place"].to_numpy()] = word_table["word"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that the filter might contain."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        present = np.ones(len(hashes), np.int64)
        for shift in _SHIFTS:
            present &= words >> ((hashes >> shift) & 63)
        return present.astype(bool)
