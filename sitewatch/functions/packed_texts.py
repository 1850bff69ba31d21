"""Strings pre-encoded as bitmasks for vectorized comparison without per-pair Python overhead."""

from collections.abc import Iterator, Sequence

import numpy as np

from sitewatch.functions.similarity import advance_lcs_state, edit_distance

MAX_PATTERN_LENGTH = 64

_CELLS_PER_CHUNK = 1 << 16


def encode_chars(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated characters encoded by frequency rank, and each text's length."""
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4"
    )
    return frequency_ranks(code_points), np.fromiter(
        map(len, texts), dtype=int, count=len(texts)
    )


def frequency_ranks(values: np.ndarray) -> np.ndarray:
    """Map small non-negative integers to their frequency ranks, with 0 for the most frequent."""
    counts = np.bincount(values)
    distinct = np.flatnonzero(counts)
    ranks = np.zeros(len(counts), dtype=np.int32)
    ranks[distinct[np.argsort(-counts[distinct], kind="stable")]] = np.arange(
        len(distinct)
    )
    return ranks[values]


def ranks_to_slots(ranks: np.ndarray, slots: int) -> np.ndarray:
    """Map frequency ranks to slots. Rare values share the last quarter of the slots."""
    num_shared = slots // 4
    return np.where(ranks < slots, ranks, slots - num_shared + ranks % num_shared)


def common_length(pattern: str, text: str) -> int:
    """Return the longest common subsequence (LCS) length. The pattern may exceed 64 characters."""
    masks, state = dict.fromkeys(text, 0), -1
    for pos, char in enumerate(pattern):
        if char in masks:
            masks[char] |= 1 << pos
    for char in text:
        state = advance_lcs_state(state, masks[char])
    return (~state).bit_count()


class PackedTexts:
    """Position bitmasks for each text and character. Pairs are specified by text index.

    Rare characters share a slot, which bounds memory use and can only overestimate similarity.
    The shorter text of a pair is the pattern, and must fit in 64 bits for the vectorized path.
    """

    def __init__(self, texts: Sequence[str], slots: int = 64):
        ranks, self.lengths = encode_chars(texts)
        self.texts = np.array(texts, dtype=object)
        self.slots = slots
        self.letters = ranks_to_slots(ranks, slots).astype(np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        is_shared = np.bincount(self.letters[ranks >= slots], minlength=slots) > 0
        self.is_blurred = np.zeros(len(texts), dtype=bool)
        self.places = np.zeros(len(texts) * slots, dtype=np.uint64)
        for pos in range(MAX_PATTERN_LENGTH):
            text_idx = np.flatnonzero(self.lengths > pos)
            chars = self.letters[self.starts[text_idx] + pos]
            self.places[text_idx * slots + chars] |= np.uint64(1 << pos)
            self.is_blurred[text_idx] |= is_shared[chars]

    def most_common(
        self, pairs: np.ndarray, exclude_masks: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an upper bound on each pair's LCS length without the ``exclude_masks`` positions."""
        lcs_bounds = self.lengths[pairs].min(axis=0)
        fits_word = lcs_bounds <= MAX_PATTERN_LENGTH
        lcs_bounds[~fits_word] = list(
            map(common_length, *self.texts[pairs[:, ~fits_word]])
        )
        pair_idx, sides = self._arranged(pairs, fits_word)
        state = ~np.zeros(len(pair_idx), dtype=np.uint64)
        excluded = None if exclude_masks is None else exclude_masks[sides, pair_idx]
        for pos, masks in enumerate(self._read(*pairs[sides, pair_idx])):
            count = len(masks)
            if excluded is not None:
                masks &= ~excluded[0, :count] & ((excluded[1, :count] >> pos & 1) - 1)
            state[:count] = advance_lcs_state(state[:count], masks)
        lcs_bounds[pair_idx] = np.bitwise_count(~state)
        return lcs_bounds

    def best_stretch(self, pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on LCS length / combined length for the pattern and any window."""
        lengths = self.lengths[pairs]
        shorter = lengths.min(axis=0)
        longer = lengths.max(axis=0)
        patterns, texts = np.where(lengths[0] <= lengths[1], pairs, pairs[::-1])
        fits_word = (shorter > 0) & (shorter <= MAX_PATTERN_LENGTH)
        ratios = np.where(shorter > MAX_PATTERN_LENGTH, 0.5, 0)
        for length in np.unique(shorter[fits_word]).tolist():
            pair_idx = np.flatnonzero(shorter == length)
            chunk_ids = np.cumsum(longer[pair_idx] + length) // _CELLS_PER_CHUNK
            for rows in np.split(pair_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
                ratios[rows] = self._slide(patterns[rows], texts[rows], length)
                if len(same_length := rows[longer[rows] == length]):
                    swapped_ratios = self._slide(
                        texts[same_length], patterns[same_length], length
                    )
                    ratios[same_length] = np.maximum(
                        ratios[same_length], swapped_ratios
                    )
        return ratios

    def distances(self, pairs: np.ndarray) -> np.ndarray:
        """Return exact Levenshtein distances, bit-parallel where possible (Myers 1999)."""
        is_eligible = self.lengths[pairs].min(axis=0) <= MAX_PATTERN_LENGTH
        is_eligible &= ~self.is_blurred[pairs].all(axis=0)
        pair_idx, sides = self._arranged(pairs, is_eligible)
        patterns, texts = pairs[sides, pair_idx]
        vertical_neg = np.zeros(len(pair_idx), dtype=np.uint64)
        vertical_pos = ~vertical_neg
        for masks in self._read(patterns, texts):
            vp = vertical_pos[: len(masks)]
            vn = vertical_neg[: len(masks)]
            d0 = (((masks & vp) + vp) ^ vp) | masks | vn
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp[:], vn[:] = hn | ~(d0 | hp), hp & d0
        length_masks = ~(~np.uint64(0) << self.lengths[patterns].astype(np.uint64))
        distances = np.zeros(len(is_eligible), dtype=int)
        distances[pair_idx] = self.lengths[texts] + np.bitwise_count(
            vertical_pos & length_masks
        )
        distances[pair_idx] -= np.bitwise_count(vertical_neg & length_masks)
        distances[~is_eligible] = edit_distance(*self.texts[pairs[:, ~is_eligible]])
        return distances

    def _arranged(
        self, pairs: np.ndarray, selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected pair indices, longest text first, and their (pattern, text) sides."""
        pair_idx = np.flatnonzero(selected)
        left = self.lengths[pairs[0, pair_idx]]
        right = self.lengths[pairs[1, pair_idx]]
        longer = np.maximum(left, right)
        order = np.argsort(
            ~longer.astype(np.min_scalar_type(longer.max(initial=0))), kind="stable"
        )
        return (
            pair_idx[order],
            np.array([left > right, left <= right], dtype=int)[:, order],
        )

    def _read(self, patterns: np.ndarray, texts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the pattern match masks for each text position, omitting exhausted texts."""
        lengths = self.lengths[texts]
        starts = self.starts[texts]
        offsets = patterns * self.slots
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for pos, count in enumerate(active_counts.tolist()):
            yield self.places.take(
                offsets[:count] + self.letters[pos:].take(starts[:count])
            )

    def _slide(
        self, patterns: np.ndarray, texts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return each pair's best window ratio, concatenating texts with padding for edge windows."""
        sizes = self.lengths[texts]
        ends = np.cumsum(sizes)
        char_idx = np.arange(sizes.sum())
        chars = self.letters.take(
            char_idx + np.repeat(self.starts[texts] - ends + sizes, sizes)
        )
        pad_offsets = np.arange(1, len(texts) + 1) * (length - 1)
        padded_idx = char_idx + np.repeat(pad_offsets, sizes)
        num_windows = ends[-1] + pad_offsets[-1]
        masks = np.zeros(
            num_windows + length, dtype=np.min_scalar_type((1 << length) - 1)
        )
        masks[padded_idx] = self.places.take(
            np.repeat(patterns * self.slots, sizes) + chars
        )
        state = ~np.zeros(num_windows, dtype=masks.dtype)
        for pos in range(length):
            state = advance_lcs_state(state, masks[pos : pos + num_windows])
        lcs_lengths = np.bitwise_count(~state)
        last = ends + pad_offsets - 1
        first = last - sizes - length + 2
        shifts = np.arange(length)[:, None]
        edge_lcs = np.maximum(lcs_lengths[first + shifts], lcs_lengths[last - shifts])
        full_window_ratios = np.maximum.reduceat(lcs_lengths, first) / (2 * length)
        return np.maximum(
            full_window_ratios, (edge_lcs / (length + shifts + 1)).max(axis=0)
        )
