"""Cheap bounds on the weighted ratio, used to prune most pairs with no false negatives.

The longest common subsequence (LCS) of two names cannot exceed their character overlap. Since each
character omitted from it breaks at most one bigram, a long LCS also requires a large bigram
overlap. Both overlaps are independent of word order and are computed bit-parallel, 64 entries at a
time. The few pairs that pass these count filters get a tighter bound from their LCS.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd

from sitewatch.functions.bit_rows import (
    init_counters,
    keep_leading_bits,
    add_and_check_overflow,
    pack_bits,
    find_set_bits,
)
from sitewatch.functions.packed_texts import (
    MAX_PATTERN_LENGTH,
    PackedTexts,
    common_length,
    ranks_to_slots,
    frequency_ranks,
    encode_chars,
)
from sitewatch.functions.similarity import (
    TOKEN_RATIO_WEIGHT,
    PARTIAL,
    PARTIAL_BY_WORDS,
    RATIO_WEIGHT,
    REMOTE,
    REMOTE_BY_WORDS,
    PARTIAL_LENGTH_RATIO,
    LONG_PARTIAL_LENGTH_RATIO,
)

PAIRS_PER_BATCH = 1 << 16

_SHARED_WORD_SCORE = PARTIAL_BY_WORDS / 2
_LETTER_SLOTS, _NEIGHBOUR_SLOTS = 256, 1024
_MAX_POSITIONED_WORDS = 8
_PAIRS_AT_ONCE = 1 << 19
_WORD_CACHE_SIZE = 1024
_EPSILON = 1e-9


def score_bounds(
    left: Sequence[str], right: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper score bounds for two lists of non-empty names.

    A pair scores at least its lower bound, and any higher score is at most its upper bound.
    """
    lower, upper = np.zeros((2, len(left), len(right)))
    for row, column, *bounds in NameBounds(left, right).candidates(0):
        lower[row, column], upper[row, column] = bounds
    return lower, upper


class NameBounds:
    """Candidate index over two lists of non-empty names. Memory scales with names, not pairs.

    A name's shape holds the lengths of its three variants: original, sorted words, distinct words.
    """

    def __init__(self, probes: Sequence[str], entries: Sequence[str]):
        names = [*probes, *entries]
        self.probes = len(probes)
        self.entries = len(entries)
        self.written = PackedTexts(names)
        words = [sorted(name.split()) for name in names]
        self.in_order = PackedTexts(list(map(" ".join, words)))
        self.words = _WordIndex(words, self.probes)
        self.shapes = np.array(
            [self.written.lengths, self.in_order.lengths, self.words.distinct]
        )
        self.entry_shapes, self.shape_of_entry = np.unique(
            self.shapes[:, self.probes :], axis=1, return_inverse=True
        )

        normalized = list(map(partial(re.compile(r"\s").sub, " "), names))
        self.letters = _Multisets(*encode_chars(normalized), self.probes, _LETTER_SLOTS)
        self.neighbours = _Multisets(
            *_extract_bigrams(normalized), self.probes, _NEIGHBOUR_SLOTS
        )

    def candidates(
        self,
        threshold: float,
        top_k: int | None = None,
        all_ties: bool = True,
        pair_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row, column, lower and upper bound for pairs that may be in a probe's ``top_k``.

        Batches never split a probe. ``pair_filter`` maps probe rows to a mask of eligible entries.
        Without ``all_ties``, a pair that at best ties with ``top_k`` earlier pairs may be pruned.
        """
        batch, size = [], 0
        for chunk in self._counted(threshold, top_k, all_ties, pair_filter):
            batch.append(chunk)
            size += len(chunk[2])
            if size >= PAIRS_PER_BATCH:
                yield self._limited(batch)
                batch, size = [], 0
        if size:
            yield self._limited(batch)

    def _counted(
        self,
        threshold: float,
        top_k: int | None,
        all_ties: bool,
        pair_filter: Callable | None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row, score cutoff and column of pairs with enough overlap, shortest probes first."""
        shapes = self.shapes[:, : self.probes]
        probe_order = np.lexsort(shapes[::-1])
        num_bits = int(shapes[0].max(initial=0) + 2).bit_length()
        get_counters = lru_cache(2)(partial(self._counters, num_bits))
        get_single_word_mask = lru_cache(1)(self._one_word_fits)
        get_postings = lru_cache(_WORD_CACHE_SIZE)(self.words.holding)
        all_entries = pack_bits(np.ones(self.entries, dtype=bool))
        step = max(1, _PAIRS_AT_ONCE // max(self.entries, 1 << num_bits, 64))
        for start in range(0, self.probes, step):
            rows = probe_order[start : start + step]
            eligible = (
                pack_bits(pair_filter(rows[:, None])) if pair_filter else all_entries
            )
            word_matches = np.zeros(
                (len(rows), len(all_entries)), dtype=all_entries.dtype
            )
            for row_matches, row in zip(word_matches, rows.tolist()):
                for word in self.words.sought_by(row):
                    row_matches |= get_postings(word)
            word_matches &= (
                np.array(list(map(get_single_word_mask, shapes[0, rows].tolist())))
                & eligible
            )
            cutoffs = np.full(len(rows), float(threshold))
            if top_k:
                cutoffs[np.bitwise_count(word_matches).sum(axis=1) >= top_k] = max(
                    threshold, _SHARED_WORD_SCORE
                )
            word_matches[cutoffs > _SHARED_WORD_SCORE] = 0

            counters = np.stack(
                list(map(get_counters, zip(*shapes[:, rows].tolist()), cutoffs)), axis=2
            )
            candidate_mask = self.letters.reaching(
                rows, counters[0]
            ) & self.neighbours.reaching(rows, counters[1])
            candidate_mask &= eligible
            candidate_mask |= (
                word_matches
                if all_ties or top_k is None
                else keep_leading_bits(word_matches, top_k)
            )
            batch_ids = (
                np.bitwise_count(candidate_mask).sum(axis=1).cumsum() // PAIRS_PER_BATCH
            )
            for batch_rows in np.split(
                np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                idx, column = find_set_bits(candidate_mask[batch_rows])
                yield rows[batch_rows[idx]], cutoffs[batch_rows[idx]], column

    def _one_word_fits(self, length: int) -> np.ndarray:
        """Return a bitset of entries where one shared word suffices for a name of this length."""
        is_partial, is_long_partial = _classify_length_ratios(
            length, self.entry_shapes[0]
        )
        return pack_bits((is_partial & ~is_long_partial).take(self.shape_of_entry))

    def _counters(
        self, num_bits: int, shape: tuple[int, ...], cutoff: float
    ) -> np.ndarray:
        """Build per-entry counters that overflow at the required character and bigram overlaps."""
        min_overlap = (
            self._needs(shape, cutoff)
            .astype(np.int32)
            .take(self.shape_of_entry, axis=1)
        )
        return init_counters(min_overlap, num_bits).swapaxes(0, 1)

    def _needs(self, shape: tuple[int, ...], cutoff: float) -> np.ndarray:
        """Return the minimum character and bigram overlaps to reach ``cutoff``, per entry shape."""
        cutoff -= _EPSILON
        if cutoff <= 0:
            return np.zeros_like(self.entry_shapes[:2])
        probe_shape = np.array(shape)[:, None]
        total_len = probe_shape + self.entry_shapes
        min_len = np.minimum(probe_shape, self.entry_shapes)
        is_partial, is_long_partial = _classify_length_ratios(
            shape[0], self.entry_shapes[0]
        )

        full_lcs = np.ceil(
            cutoff
            * total_len
            / [[RATIO_WEIGHT], [TOKEN_RATIO_WEIGHT], [TOKEN_RATIO_WEIGHT]]
        )
        full_lcs[1:, is_partial] = np.inf
        full_lcs[full_lcs > min_len] = np.inf
        weights = _partial_weights(is_long_partial)
        partial_lcs = np.ceil(cutoff * min_len[:2] / np.maximum(weights - cutoff, 1))
        partial_lcs[(partial_lcs > min_len[:2]) | ~is_partial] = np.inf
        aligned_len = np.minimum(
            2 * min_len[:2], np.floor(weights * partial_lcs / cutoff)
        )

        min_chars = np.vstack([full_lcs, partial_lcs]).min(axis=0)
        min_bigrams = np.vstack(
            [3 * full_lcs - total_len + 1, 3 * partial_lcs - aligned_len - 1]
        ).min(axis=0)
        min_word_width = (
            np.ceil(cutoff * min_len[2] / max(TOKEN_RATIO_WEIGHT - cutoff, 1)) + 1
        )
        min_word_width[is_partial] = np.inf
        min_word_width[is_long_partial & (cutoff <= REMOTE_BY_WORDS / 2)] = 1
        # Shared words also count toward character and bigram overlap, except for one space.
        min_overlap = np.minimum(
            [min_chars, min_bigrams], [min_word_width - 1, min_word_width]
        )
        return np.clip(min_overlap, 0, shape[0] + 2)

    def _limited(self, batch: list[tuple]) -> tuple[np.ndarray, ...]:
        """Bound each variant's score by overlap counts, then tighten bounds that reach the cutoff."""
        row, cutoff, column = map(np.concatenate, zip(*batch))
        char_overlap, bigram_overlap, word_overlap = (
            index.shared(row, column)
            for index in (self.letters, self.neighbours, self.words)
        )
        pairs = np.array([row, column + self.probes])
        probe_shapes, entry_shapes = (self.shapes.take(side, axis=1) for side in pairs)
        total_len = np.maximum(probe_shapes + entry_shapes, 1)
        min_len = np.maximum(np.minimum(probe_shapes, entry_shapes), 1)
        is_partial, is_long_partial = _classify_length_ratios(
            probe_shapes[0], entry_shapes[0]
        )
        weights = _partial_weights(is_long_partial)

        shared_len = np.maximum(word_overlap - 1, 0)
        shared_score = TOKEN_RATIO_WEIGHT * shared_len / (shared_len + min_len[2])
        lower = np.where(is_partial, (word_overlap > 0) * weights[1] / 2, shared_score)
        upper = lower.copy()

        def find_pairs_to_refine(bound: np.ndarray) -> np.ndarray:
            return np.flatnonzero((bound >= cutoff) & (bound > upper))

        for variant, weight in enumerate(
            (RATIO_WEIGHT, TOKEN_RATIO_WEIGHT, TOKEN_RATIO_WEIGHT)
        ):
            max_lcs = np.minimum(
                char_overlap, (bigram_overlap + total_len[variant] - 1) // 3
            )
            if variant:
                max_lcs[is_partial] = 0
            idx = find_pairs_to_refine(weight * max_lcs / total_len[variant])
            if variant < 2:
                refined = (self.written, self.in_order)[variant].most_common(
                    pairs[:, idx]
                )
            else:
                refined = word_overlap[idx] + self._common_in_own_words(pairs[:, idx])
            bound = weight * np.minimum(max_lcs[idx], refined) / total_len[variant, idx]
            upper[idx] = np.maximum(upper[idx], bound)

        for texts, weight, length in zip(
            (self.written, self.in_order), weights, min_len
        ):
            max_partial_lcs = np.minimum(
                np.minimum(char_overlap, length), (bigram_overlap + length + 1) / 2
            )
            max_partial_lcs[~is_partial] = 0
            idx = find_pairs_to_refine(
                weight * max_partial_lcs / (length + max_partial_lcs)
            )
            max_partial_lcs[idx] = np.minimum(
                max_partial_lcs[idx], texts.most_common(pairs[:, idx])
            )
            bound = weight * max_partial_lcs / (length + max_partial_lcs)
            idx = find_pairs_to_refine(bound)
            refined = weight[idx] * texts.best_stretch(pairs[:, idx]) + _EPSILON
            upper[idx] = np.maximum(upper[idx], np.minimum(bound[idx], refined))

        is_candidate = upper >= cutoff
        return (
            row[is_candidate],
            column[is_candidate],
            lower[is_candidate],
            upper[is_candidate],
        )

    def _common_in_own_words(self, pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's LCS length after removing its shared words."""
        has_masks = self.words.is_marked[pairs].all(axis=0)
        max_lcs = np.zeros(len(has_masks), dtype=int)
        masked_pairs = pairs[:, has_masks]
        max_lcs[has_masks] = self.in_order.most_common(
            masked_pairs, self.words.shared_places(masked_pairs)
        )
        for idx in np.flatnonzero(~has_masks):
            a, b = (set(text.split()) for text in self.in_order.texts[pairs[:, idx]])
            max_lcs[idx] = common_length(
                " ".join(sorted(a - b)), " ".join(sorted(b - a))
            )
        return max_lcs


class _WordIndex:
    """Inverted index from words to entries, with position masks for each name's first sorted words.

    A word's width is its length plus one space. ``distinct`` is each name's deduplicated length.
    """

    def __init__(self, names: list[list[str]], probes: int):
        vocab, self.entries = {}, len(names) - probes
        word_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in chain(*names)], dtype=int
        )
        self.widths = np.fromiter(map(len, vocab), dtype=int, count=len(vocab)) + 1
        starts = np.cumsum([0, *map(len, names)])
        name_ids = np.repeat(np.arange(len(names)), np.diff(starts))
        self._mark(word_ids, name_ids, starts)

        is_first = (np.diff(word_ids, prepend=-1) != 0) | (
            np.diff(name_ids, prepend=-1) != 0
        )
        word_ids = word_ids[is_first]
        name_ids = name_ids[is_first]
        widths = np.bincount(name_ids, self.widths[word_ids], len(names)).astype(int)
        self.distinct = np.maximum(widths - 1, 0)
        is_entry = name_ids >= probes
        self.held = np.sort(
            word_ids[is_entry] * self.entries + name_ids[is_entry] - probes
        )
        is_lookup_word = ~is_entry & np.isin(word_ids, word_ids[is_entry])
        self.sought = word_ids[is_lookup_word]
        self.starts = np.searchsorted(name_ids[is_lookup_word], np.arange(probes + 1))

    def _mark(
        self, word_ids: np.ndarray, name_ids: np.ndarray, starts: np.ndarray
    ) -> None:
        offsets = np.r_[0, np.cumsum(self.widths[word_ids])]
        positions = np.arange(len(word_ids)) - starts[name_ids]
        fits_mask = np.diff(offsets[starts]) <= MAX_PATTERN_LENGTH
        self.is_marked = fits_mask & (np.diff(starts) <= _MAX_POSITIONED_WORDS)
        idx = np.flatnonzero(fits_mask[name_ids] & (positions < _MAX_POSITIONED_WORDS))
        cells = positions[idx], name_ids[idx]
        widths = self.widths[word_ids[idx]].astype(np.uint64)
        shifts = (offsets[idx] - offsets[starts[name_ids[idx]]]).astype(np.uint64)
        self.numbers = np.zeros((_MAX_POSITIONED_WORDS, len(fits_mask)), dtype=np.int32)
        self.places = np.zeros(self.numbers.shape, dtype=np.uint64)
        self.numbers[cells] = word_ids[idx] + 1
        self.places[cells] = ~np.uint64(0) >> (64 - widths) << shifts >> 1

    def sought_by(self, probe: int) -> list[int]:
        """Return the IDs of the probe's words that occur in at least one entry."""
        return self.sought[self.starts[probe] : self.starts[probe + 1]].tolist()

    def holding(self, word_id: int) -> np.ndarray:
        """Return a bitset of the entries that contain the word."""
        start, end = self.held.searchsorted(
            [word_id * self.entries, (word_id + 1) * self.entries]
        )
        mask = np.zeros(self.entries, dtype=bool)
        mask[self.held[start:end] - word_id * self.entries] = True
        return pack_bits(mask)

    def shared(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return the total width of the distinct words shared by each pair of names."""
        overlap = np.zeros(len(row), dtype=int)
        sizes = np.diff(self.starts)[row]
        for position in range(sizes.max(initial=0)):
            idx = np.flatnonzero(sizes > position)
            word_ids = self.sought[self.starts[row[idx]] + position]
            keys = word_ids * self.entries + column[idx]
            is_match = self.held.take(self.held.searchsorted(keys), mode="clip") == keys
            overlap[idx] += self.widths[word_ids] * is_match
        return overlap

    def shared_places(self, pairs: np.ndarray) -> np.ndarray:
        """Return bitmasks of the shared words in each sorted name, plus one space per word."""
        left_words, right_words = (self.numbers.take(side, axis=1) for side in pairs)
        is_match = left_words[:, None] == right_words[None, :]
        masks = np.array(
            [
                (self.places.take(side, axis=1) * is_match.any(axis=axis)).sum(axis=0)
                for side, axis in zip(pairs, (1, 0))
            ]
        )
        return np.where(masks & 1, masks | (masks + 1), masks)


class _Multisets:
    """Bitmap index of each name's items. Repeats count separately, and rare items share a slot."""

    def __init__(
        self, items: np.ndarray, sizes: np.ndarray, probes: int, num_slots: int
    ):
        name_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        vocab_size = np.int64(items.max()) + 1
        items = np.sort(name_ids * vocab_size + items)
        occurrence = np.arange(len(items), dtype=np.int32)
        occurrence -= np.maximum.accumulate(
            occurrence * np.r_[True, items[1:] != items[:-1]]
        )
        items %= vocab_size
        items += occurrence * vocab_size
        items = ranks_to_slots(
            frequency_ranks(pd.factorize(items, size_hint=num_slots)[0]), num_slots
        )
        self.sizes = sizes[:probes]
        self.starts = np.r_[0, np.cumsum(sizes[:probes])]
        self.items, entry_slice = items[: self.starts[-1]].copy(), slice(
            self.starts[-1], None
        )
        # The last slot is unset for every entry, so it can pad the shorter probes in a batch.
        bitmap = np.zeros((num_slots + 1, len(sizes) - probes), dtype=bool)
        bitmap[items[entry_slice], name_ids[entry_slice] - probes] = True
        self.holders = pack_bits(bitmap)

    def reaching(self, rows: np.ndarray, counters: np.ndarray) -> np.ndarray:
        """Return, per probe row, a bitset of the entries that may reach the required overlap."""
        positions = np.arange(self.sizes[rows].max())[:, None]
        items = self.items.take(self.starts[rows] + positions, mode="clip")
        items[positions >= self.sizes[rows]] = len(self.holders) - 1
        return add_and_check_overflow(
            counters, (self.holders.take(slots, axis=0) for slots in items)
        )

    def shared(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's overlap. Pairs must be sorted by probe length."""
        sizes = self.sizes[row]
        starts = self.starts[row]
        bitmap = self.holders.view(np.uint8)
        byte_idx = column >> 3
        bit_idx = (column & 7).astype(np.uint8)
        overlap = np.zeros(len(row), dtype=np.min_scalar_type(sizes[-1]))
        for position, first in enumerate(
            sizes.searchsorted(np.arange(sizes[-1]), "right").tolist()
        ):
            items = self.items[position:].take(starts[first:])
            overlap[first:] += (
                bitmap.take(items * bitmap.shape[1] + byte_idx[first:])
                >> bit_idx[first:]
                & 1
            )
        return overlap.astype(int)


def _extract_bigrams(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded character bigrams of the space-padded names and the count per name."""
    char_codes, _ = encode_chars([f" {' '.join(names)} "])
    bigrams = char_codes[:-1] * (np.int64(char_codes.max()) + 1) + char_codes[1:]
    return bigrams, np.array([len(name) + 1 for name in names])


def _classify_length_ratios(
    left_len: np.ndarray | int, right_len: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_len = np.minimum(left_len, right_len)
    max_len = np.maximum(left_len, right_len)
    return (
        max_len >= PARTIAL_LENGTH_RATIO * min_len,
        max_len > LONG_PARTIAL_LENGTH_RATIO * min_len,
    )


def _partial_weights(is_long_partial: np.ndarray) -> np.ndarray:
    return np.where(
        is_long_partial, [[REMOTE], [REMOTE_BY_WORDS]], [[PARTIAL], [PARTIAL_BY_WORDS]]
    )
