"""Vectorized fuzzy similarity scores, from 0 to 100, for pairs of site names.

The simple ratio of two strings is 200 times the length of their longest common subsequence (LCS)
divided by their combined length. The weighted ratio is the maximum of several comparisons:

* the simple ratio, for every pair;
* when the length ratio is below 1.5, 95% of the token sort ratio and of the token set ratio
  (shared tokens with and without each name's remaining tokens);
* otherwise 90% of the partial ratio (the shorter name against the best substring of the longer),
  and 95% of that for the sorted tokens, where any shared token counts as a perfect match. The 90%
  drops to 60% when the length ratio exceeds 8.

Each score is a single division of two integers, so equal scores are equal floats and thresholds
and ties are exact. NumPy is used because Spark has no built-in LCS function.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

PARTIAL_LENGTH_RATIO = 1.5
LONG_PARTIAL_LENGTH_RATIO = 8

# Each comparison's weight is twice its score for a perfect match.
RATIO_WEIGHT = 200
TOKEN_RATIO_WEIGHT = 190
PARTIAL, PARTIAL_BY_WORDS = 180, 171
REMOTE, REMOTE_BY_WORDS = 120, 114

_CELLS_PER_CHUNK = 1 << 22


def name_score(left: str | Column, right: str | Column) -> Column:
    """Return the weighted ratio of two string columns. Null or empty strings score 0."""

    @pandas_udf("double")
    def score(left_names: pd.Series, right_names: pd.Series) -> pd.Series:
        return pd.Series(weighted_ratio(left_names.tolist(), right_names.tolist()))

    return score(left, right)


def weighted_ratio(
    left: Sequence[str | None], right: Sequence[str | None]
) -> np.ndarray:
    """Compute the weighted ratio for each pair of names."""
    scores = np.zeros(len(left))
    pending = defaultdict(list)
    tokenize = cache(_tokenize_name)
    for i, names in enumerate(zip(left, right)):
        for scorer, weight, x, y in (
            _iter_comparisons(*names, tokenize) if all(names) else ()
        ):
            if x and x == y:
                scores[i] = max(scores[i], weight / 2)
            elif x and y and scores[i] < weight / 2:
                pending[scorer].append((i, weight, x, y))

    for scorer, comparisons in pending.items():
        pair_idx, weights, patterns, texts = zip(*comparisons)
        pair_idx = np.array(pair_idx)
        weights = np.array(weights)
        for rows, pattern, text in _iter_code_point_chunks(patterns, texts):
            np.maximum.at(scores, pair_idx[rows], scorer(weights[rows], pattern, text))
    return scores


def _tokenize_name(name: str) -> tuple[frozenset[str], str]:
    """Return a name's token set and a string of all its tokens in sorted order."""
    tokens = sorted(name.split())
    return frozenset(tokens), " ".join(tokens)


def _iter_comparisons(
    a: str, b: str, tokenize: Callable
) -> Iterator[tuple[Callable, int, str, str]]:
    """Yield the scorer, weight and two strings for each comparison that applies to a pair."""
    yield _full_ratio, RATIO_WEIGHT, a, b
    token_sets, token_sorted = zip(tokenize(a), tokenize(b))
    shared = token_sets[0] & token_sets[1]
    shorter, longer = sorted((a, b), key=len)
    if len(longer) < PARTIAL_LENGTH_RATIO * len(shorter):
        set_strings = [
            " ".join(sorted(shared) + sorted(tokens - shared))
            for tokens in (shared, *token_sets)
        ]
        for x, y in {token_sorted, *combinations(set_strings, 2)}:
            yield _full_ratio, TOKEN_RATIO_WEIGHT, x, y
        return

    is_long_partial = len(longer) > LONG_PARTIAL_LENGTH_RATIO * len(shorter)
    yield _partial_ratio, REMOTE if is_long_partial else PARTIAL, shorter, longer
    for x, y in [(token, token) for token in shared] or (
        token_sorted,
        token_sorted[::-1],
    ):
        if len(x) <= len(y):
            yield _partial_ratio, (
                REMOTE_BY_WORDS if is_long_partial else PARTIAL_BY_WORDS
            ), x, y


def edit_distance(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Compute the Levenshtein distance of each pair, for ranking candidates within a Spark task."""
    distances = np.zeros(len(left), dtype=np.int32)
    for rows, a, b in _iter_code_point_chunks(left, right):
        offsets = np.arange(b.shape[1] + 1, dtype=np.int32)
        costs = np.tile(offsets, (len(rows), 1))
        for char in a.T[:, :, None]:
            next_costs = costs + 1
            np.minimum(
                next_costs[:, 1:], costs[:, :-1] + (b != char), out=next_costs[:, 1:]
            )
            next_costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
            costs = np.where(char >= 0, next_costs, costs)
        distances[rows] = costs[np.arange(len(rows)), _lengths(b)]
    return distances


def _iter_code_point_chunks(
    left: Sequence[str], right: Sequence[str]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices and two code point matrices for each chunk of similar-length pairs.

    Each side is padded with a different negative value so padding never matches.
    """
    sides = [np.array(side, dtype=object) for side in (left, right)]
    lengths = [
        np.fromiter(map(len, side), dtype=int, count=len(side)) for side in sides
    ]
    widths = 2 ** np.ceil(np.log2(np.maximum(*lengths).clip(min=32))).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        chunk_size = max(1, _CELLS_PER_CHUNK // width**2)
        for rows in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
            matrices = []
            for side, length, padding in zip(sides, lengths, (-1, -2)):
                max_len = max(1, length[rows].max())
                codes = (
                    side[rows].astype(f"U{max_len}").view(np.int32).reshape(-1, max_len)
                )
                matrices.append(
                    np.where(np.arange(max_len) < length[rows, None], codes, padding)
                )
            yield rows, *matrices


def _lengths(codes: np.ndarray) -> np.ndarray:
    return (codes >= 0).sum(axis=1)


def _build_match_masks(pattern: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Build a bitmask of matching pattern positions for each character of the text."""
    packed = np.packbits(
        text[:, :, None] == pattern[:, None, :], axis=2, bitorder="little"
    )
    words = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view("<u8")
    if words.shape[2] == 1:
        return words[:, :, 0]
    return sum(words[:, :, i].astype(object) << 64 * i for i in range(words.shape[2]))


def advance_lcs_state(state: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Advance the state by one character. Its zero-bit count is the LCS length (Hyyrö 2004)."""
    matches = state & masks
    return (state + matches) | (state - matches)


def _lcs_length(state: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~state).astype(int)


def _full_ratio(
    weight: np.ndarray, pattern: np.ndarray, text: np.ndarray
) -> np.ndarray:
    masks = _build_match_masks(pattern, text)
    state = ~np.zeros_like(masks[:, 0])
    for char_masks in masks.T:
        state = advance_lcs_state(state, char_masks)
    return weight * _lcs_length(state) / (_lengths(pattern) + _lengths(text))


def _partial_ratio(
    weight: np.ndarray, pattern: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return the best sliding-window score, including partial windows at both ends of the text.

    Tracks one LCS state per start position.
    """
    masks = _build_match_masks(pattern, text)
    length = _lengths(pattern)[:, None]
    weight, width = weight[:, None], text.shape[1]
    state = ~np.zeros_like(masks)
    prefix_scores = []
    for step in range(pattern.shape[1]):
        char_masks = masks[:, step:] * (step < length)
        state[:, : width - step] = advance_lcs_state(
            state[:, : width - step], char_masks
        )
        prefix_scores.append(weight * _lcs_length(state[:, :1]) / (length + step + 1))
    window_lengths = np.clip(_lengths(text)[:, None] - np.arange(width), 0, length)
    return np.hstack(
        [weight * _lcs_length(state) / (length + window_lengths), *prefix_scores]
    ).max(axis=1)
