"""An exact containment join of token sets with prefix, length and positional filters.

The filters follow Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Tokens are ranks in a global ordering, rarest first. Any ordering gives the same
pairs, but rarer prefix tokens produce fewer candidates to verify.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from sitewatch.llm.arrays import (
    sizes_to_offsets,
    distinct,
    is_run_start,
    span_indices,
    expand_runs,
)


class TemplateIndex:
    """Templates stored as sorted token sets, with an inverted index over their prefixes."""

    def __init__(
        self, templates: Sequence[np.ndarray], vocab_size: int, threshold: float
    ):
        token_sets = [distinct(tokens) for tokens in templates]
        min_containment = Fraction(threshold).limit_denominator(10_000)
        self.token_count = vocab_size
        self.tokens = np.concatenate(token_sets)
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        self.needed = np.array(
            [math.ceil(min_containment * len(tokens)) for tokens in token_sets]
        )
        template_ids, positions = expand_runs(self.sizes)
        remaining = self.sizes[template_ids] - positions
        prefix_idx = np.flatnonzero(remaining >= self.needed[template_ids])
        postings = prefix_idx[np.argsort(self.tokens[prefix_idx], kind="stable")]
        self.posted_template = template_ids[postings]
        self.posted_remaining = remaining[postings]
        self.posting_bounds = sizes_to_offsets(
            np.bincount(self.tokens[prefix_idx], minlength=vocab_size)
        )

    def join(self, blocks: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the block ID, template ID and containment of each pair that meets the threshold.

        ``blocks`` and ``tokens`` are parallel arrays of (block, token) occurrences, in any order.
        """
        keys = distinct(blocks * self.token_count + tokens)
        block_ids, template_ids = self._candidates(*np.divmod(keys, self.token_count))
        sizes = self.sizes[template_ids]
        template_tokens = self.tokens[
            span_indices(sizes_to_offsets(self.sizes)[template_ids], sizes)
        ]
        lookup_keys = np.repeat(block_ids, sizes) * self.token_count + template_tokens
        is_match = (
            keys.take(np.searchsorted(keys, lookup_keys), mode="clip") == lookup_keys
        )
        overlap = np.add.reduceat(is_match, sizes_to_offsets(sizes)[:-1])
        meets_threshold = overlap >= self.needed[template_ids]
        return (
            block_ids[meets_threshold],
            template_ids[meets_threshold],
            (overlap / sizes)[meets_threshold],
        )

    def _candidates(
        self, blocks: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(np.flatnonzero(is_run_start(blocks)), append=len(blocks))
        run_ids, positions = expand_runs(sizes)
        remaining = sizes[run_ids] - positions
        posting_counts = np.diff(self.posting_bounds)[tokens]
        token_idx = np.repeat(np.arange(len(tokens)), posting_counts)
        posting_idx = span_indices(self.posting_bounds[tokens], posting_counts)
        min_overlap = self.needed[self.posted_template[posting_idx]]

        has_min_length = sizes[run_ids[token_idx]] >= min_overlap
        in_block_prefix = remaining[token_idx] >= min_overlap
        passes_filters = has_min_length & in_block_prefix
        token_idx = token_idx[passes_filters][::-1]
        posting_idx = posting_idx[passes_filters][::-1]

        # Positional filter: the shorter suffix after the last prefix match bounds further overlap.
        pair_keys = (
            blocks[token_idx] * len(self.sizes) + self.posted_template[posting_idx]
        )
        pair_keys, last_match, prefix_overlap = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        max_suffix_overlap = (
            np.minimum(
                remaining[token_idx[last_match]],
                self.posted_remaining[posting_idx[last_match]],
            )
            - 1
        )
        block_ids, template_ids = np.divmod(pair_keys, len(self.sizes))
        is_candidate = prefix_overlap + max_suffix_overlap >= self.needed[template_ids]
        return block_ids[is_candidate], template_ids[is_candidate]
