"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids."""

from typing import NamedTuple

import numpy as np

from sitewatch.llm.arrays import sizes_to_offsets, is_run_start, mix64

# A symbol pair and its position are packed into a single 64-bit sort key.
_SYMBOL_BITS = 21
_POSITION_BITS = 21
MAX_TOKENS = 1 << _POSITION_BITS

# A rule is stored as three integers, so it only saves space if used at least four times.
MIN_PAIR_FREQUENCY = 4


class Grammar(NamedTuple):
    """A compressed token sequence and the rules needed to expand it.

    Symbols below ``len(alphabet)`` are terminals that index into ``alphabet``; the rest refer to
    rules. Rule n expands to ``left[n]`` and ``right[n]``, and ultimately to ``lengths[n]`` ids.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only rules overlapping the range."""
        num_terminals = len(self.alphabet)
        sizes = np.concatenate([np.ones(num_terminals, np.int64), self.lengths])
        bounds = sizes_to_offsets(sizes[self.sequence])
        if not 0 <= start <= stop <= bounds[-1]:
            raise IndexError(
                f"No ids from {start} to {stop} in a grammar of {bounds[-1]}"
            )
        overlap = slice(
            np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, stop)
        )
        symbols = self.sequence[overlap].astype(np.intp)
        positions = bounds[overlap] - start
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
            terminals = np.flatnonzero(in_range & (symbols < num_terminals))
            ids[positions[terminals]] = self.alphabet[symbols[terminals]]
            nonterminals = np.flatnonzero(in_range & (symbols >= num_terminals))
            rules = symbols[nonterminals] - num_terminals
            positions = positions[nonterminals]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.intp
            )
            positions = np.concatenate(
                [positions, positions + sizes[symbols[: len(rules)]]]
            )
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as a width byte followed by little-endian integers of that width."""
        packed = {}
        for name, values in self._asdict().items():
            width = np.min_scalar_type(int(values.max(initial=0))).itemsize
            packed[name] = bytes([width]) + values.astype(f"<u{width}").tobytes()
        return packed

    @classmethod
    def from_bytes(cls, packed: dict[str, bytes]) -> "Grammar":
        """Deserialize a grammar from the output of ``to_bytes``."""
        fields = (packed[name] for name in cls._fields)
        return cls(*(np.frombuffer(data, f"<u{data[0]}", offset=1) for data in fields))


def compress(ids: np.ndarray, min_frequency: int = MIN_PAIR_FREQUENCY) -> Grammar:
    """Replace frequent pairs with new symbols until none can be replaced ``min_frequency`` times.

    Each pass replaces many pairs at once. When two overlap, the more frequent takes priority, as
    if it had been replaced first. Pairs of existing symbols never become more frequent, so rare
    pairs are not recounted.
    """
    if len(ids) > MAX_TOKENS or min_frequency < 2:
        raise ValueError(
            f"A grammar has up to {MAX_TOKENS} ids, and a rule two uses or more"
        )
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1)[ids]
    sizes = np.ones(len(alphabet), np.int64)
    rules = np.zeros(0, np.int64)
    is_candidate = np.ones(len(ids), bool)
    while True:
        pairs, positions, pair_indices, ranks = _find_frequent_pairs(
            sequence, is_candidate, min_frequency
        )
        priority = np.zeros(len(sequence) + 1, np.int32)
        priority[positions] = ranks[pair_indices]
        is_local_max = priority > 0
        is_local_max[1:] &= priority[1:] > priority[:-1]
        is_local_max[:-1] &= priority[:-1] > priority[1:]
        selected = is_local_max[positions]
        is_accepted = (
            np.bincount(pair_indices[selected], minlength=len(pairs)) >= min_frequency
        )
        if not is_accepted.any():
            return Grammar(
                alphabet, *_unpack_pairs(rules), sizes[len(alphabet) :], sequence
            )

        selected = np.flatnonzero(selected & is_accepted[pair_indices])
        to_replace = positions[selected]
        is_candidate = priority[:-1] > 0
        is_candidate[:-1] |= sequence[:-1] == sequence[1:]
        sequence[to_replace] = (
            len(sizes) - 1 + np.cumsum(is_accepted, dtype=np.int32)
        )[pair_indices[selected]]
        is_new = sequence >= len(sizes)
        is_candidate[:-1] |= is_new[1:]
        keep_indices = np.flatnonzero(np.concatenate([[True], ~is_new[:-1]]))
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]
        left, right = _unpack_pairs(pairs[is_accepted])
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])
        rules = np.concatenate([rules, pairs[is_accepted]])


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 1 << _SYMBOL_BITS)


def _find_frequent_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, min_frequency: int
) -> tuple[np.ndarray, ...]:
    """Return frequent pairs, each occurrence's position and pair index, and frequency ranks."""
    should_count = is_candidate[:-1].copy()
    # Pairs overlap within a run of the same symbol, so only every other one can be replaced.
    repeats = np.flatnonzero(sequence[:-1] == sequence[1:])
    run_start_mask = is_run_start(repeats - np.arange(len(repeats)))
    should_count[
        repeats[(repeats - np.maximum.accumulate(repeats * run_start_mask)) % 2 == 1]
    ] = False

    positions = np.flatnonzero(should_count)
    keys = sequence[positions].astype(np.int64) << _SYMBOL_BITS
    keys |= sequence[1:][positions]
    keys <<= _POSITION_BITS
    keys |= positions
    keys.sort()
    group_starts = np.flatnonzero(is_run_start(keys >> _POSITION_BITS))
    counts = np.diff(group_starts, append=len(keys))
    is_frequent = counts >= min_frequency
    positions = keys[np.repeat(is_frequent, counts)] & (MAX_TOKENS - 1)
    pairs = keys[group_starts[is_frequent]] >> _POSITION_BITS
    counts = counts[is_frequent]
    # Break ties by hash. Breaking them by value would replace only one pair per pass in a repeated
    # passage of ascending ids.
    ranks = np.empty(len(pairs), np.int32)
    tie_breakers = (mix64(pairs) >> 32).astype(np.int64)
    ranks[np.argsort((counts << 32) | tie_breakers)] = np.arange(1, len(pairs) + 1)
    return pairs, positions, np.repeat(np.arange(len(pairs)), counts), ranks
