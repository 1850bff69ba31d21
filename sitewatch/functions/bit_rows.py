"""Boolean rows packed into 64-bit words, so one bitwise operation evaluates 64 pairs."""

from collections.abc import Iterator
from functools import reduce

import numpy as np


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words."""
    *leading_dims, width = flags.shape
    packed_bytes = np.zeros((*leading_dims, -(-width // 64) * 8), dtype=np.uint8)
    packed_bytes[..., : -(-width // 8)] = np.packbits(flags, axis=-1, bitorder="little")
    return packed_bytes.view("<u8")


def find_set_bits(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of all set bits, in row-major order."""
    packed_bytes = rows.view(np.uint8).ravel()
    byte_idx = np.flatnonzero(packed_bytes != 0)
    bit_idx = np.flatnonzero(
        np.unpackbits(packed_bytes[byte_idx], bitorder="little").view(bool)
    )
    return np.divmod(byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7), 64 * rows.shape[1])


def keep_leading_bits(rows: np.ndarray, count: int) -> np.ndarray:
    """Keep the first ``count`` set bits of each row. Up to ``count - 1`` extra bits may remain."""
    popcounts = np.bitwise_count(rows)
    remaining = rows
    for _ in range(min(count, 64)):
        remaining = remaining & (remaining - 1)
    return np.where(popcounts.cumsum(axis=1) - popcounts < count, rows ^ remaining, 0)


def init_counters(thresholds: np.ndarray, num_bits: int) -> np.ndarray:
    """Build bit-sliced counters that overflow into an extra final row at ``thresholds``."""
    initial = ((1 << num_bits) - thresholds).astype(np.min_scalar_type(1 << num_bits))
    return pack_bits(
        np.array([(initial & (1 << bit)) != 0 for bit in range(num_bits + 1)])
    )


def add_and_check_overflow(
    counters: np.ndarray, addends: Iterator[np.ndarray]
) -> np.ndarray:
    """Add all rows to the counters and return the overflow mask. Mutates and consumes both inputs."""
    for bit_plane in counters[:-1]:
        addends = _carry_save_add(bit_plane, addends)
    return reduce(np.bitwise_or, addends, counters[-1])


def _carry_save_add(
    bit_plane: np.ndarray, addends: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Add rows to one bit plane, two at a time, and yield the carries for the next plane."""
    for first in addends:
        second = next(addends, None)
        if second is None:
            first &= bit_plane
        else:
            second ^= first
            first ^= bit_plane
            bit_plane ^= second
            first |= second
            first ^= bit_plane
        yield first
