"""Normalize texts into templates by replacing numbers, names and units with typed slots."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitewatch.llm.arrays import is_run_start, mix64
from sitewatch.llm.words import (
    NOT_ALPHANUMERIC,
    split_words,
    find_text_indices,
    word_rule,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Sentinel link values for tokens with no back-reference to an equal slot.
UNBOUND, NEW_NAME = -1, 0

# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, money and ratio. Plurals ending in "s" also match.
UNITS = """mm cm km millimeter centimeter meter kilometer metre kilometre inch inches foot feet ft
    yard mile mph kph mg kg milligram gram kilogram ounce oz pound lb ton tonne ml milliliter liter
    litre gallon pint quart cup second minute hour day week month year cent dollar euro yen rupee
    usd eur percent degree""".split()

# Ambiguous one-letter symbols, treated as units only when they follow a number.
UNIT_SYMBOLS = "m g l s h".split()

# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_OPENERS = (
    """a after all an and as at but by calculate each every find for from he her his
    how i if in is it on she so solve suppose that the then there these they this to we what when
    where which while who why with you""".split()
)

# No-break space, currency signs, guillemets, typographic quotes and dashes.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}-\x{A5}\x{AB}\x{B0}\x{BB}\x{BF}\x{2000}-\x{206F}\x{20A0}-\x{20CF}]"
)

_WORD_RULE = word_rule(NOT_ALPHANUMERIC, lower_case=False)
_SYMBOL, _OPENER = 4, 5


class Template(NamedTuple):
    """Template tokens for a batch of texts, with per-text offsets in ``bounds``.

    Token n spans the word slice ``firsts[n]:firsts[n + 1]``. A slot's link is the distance in
    tokens to the previous slot with the same value in the same text.
    """

    symbols: np.ndarray
    is_slot: np.ndarray
    links: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray


class Canonicaliser:
    """Tokenizes texts into lowercase words without punctuation and builds their templates."""

    def __init__(self):
        kind_by_word = (
            dict.fromkeys(SENTENCE_OPENERS, _OPENER)
            | dict.fromkeys(UNIT_SYMBOLS, _SYMBOL)
            | dict.fromkeys([*UNITS, *(f"{unit}s" for unit in UNITS)], UNIT)
            | dict.fromkeys(NUMBER_WORDS, NUMBER)
        )
        self.listed = pa.array(
            split_words(pa.array(list(kind_by_word)), _WORD_RULE).hashes()
        )
        self.listed_kinds = np.array([*kind_by_word.values(), LITERAL], np.int8)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Template]:
        """Return the word hashes, per-text word offsets and templates for a batch of texts."""
        texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
        cased_words = split_words(texts, _WORD_RULE)
        words = split_words(pc.utf8_lower(texts), _WORD_RULE)
        hashes = words.hashes()
        first_byte = words.data[words.starts]
        second_byte_differs = (
            cased_words.data[cased_words.starts + 1] != words.data[words.starts + 1]
        )
        is_capitalized = (cased_words.data[cased_words.starts] != first_byte) | (
            (first_byte >= 0xC0) & second_byte_differs
        )
        is_text_start = np.zeros(len(hashes) + 1, bool)
        is_text_start[words.bounds] = True

        kinds = self.listed_kinds[
            pc.index_in(hashes, self.listed).fill_null(-1).to_numpy()
        ]
        kinds[is_capitalized & (kinds == LITERAL)] = NAME
        kinds[first_byte - ord("0") < 10] = NUMBER
        symbol_idx = np.flatnonzero((kinds == _SYMBOL) & ~is_text_start[:-1])
        kinds[symbol_idx[kinds[symbol_idx - 1] == NUMBER]] = UNIT
        kinds[kinds > UNIT] = LITERAL
        return (
            hashes,
            words.bounds,
            _build_template(hashes, kinds, is_text_start[:-1], words.bounds),
        )


def _build_template(
    hashes: np.ndarray,
    kinds: np.ndarray,
    is_text_start: np.ndarray,
    word_offsets: np.ndarray,
) -> Template:
    """Build templates, merging adjacent slots of the same kind, e.g. ``1,200.50`` or ``Mary Ann``."""
    token_starts = np.flatnonzero(
        is_run_start(kinds) | is_text_start | (kinds == LITERAL)
    )
    token_offsets = np.searchsorted(token_starts, word_offsets)
    kinds = kinds[token_starts]
    symbols = hashes[token_starts]
    token_starts = np.append(token_starts, len(hashes))
    slots = np.flatnonzero(kinds)
    symbols[slots] = mix64(kinds[slots])

    # Units are never linked because they inflect with the number, e.g. "1 hour" and "2 hours".
    linkable = slots[kinds[slots] != UNIT]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    slot_keys = (
        prefix_sums[token_starts[linkable + 1]]
        - prefix_sums[token_starts[linkable]]
        + mix64(find_text_indices(token_offsets, linkable))
    )
    order = np.argsort(slot_keys, kind="stable")
    linkable = linkable[order]
    duplicates = np.flatnonzero(~is_run_start(slot_keys[order]))
    links = np.where(kinds == NAME, np.int32(NEW_NAME), np.int32(UNBOUND))
    links[linkable[duplicates]] = linkable[duplicates] - linkable[duplicates - 1]
    return Template(symbols, kinds != LITERAL, links, token_starts, token_offsets)
