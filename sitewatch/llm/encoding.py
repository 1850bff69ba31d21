"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sitewatch.llm.arrays import sizes_to_offsets, span_indices
from sitewatch.llm.words import WHITE_SPACE, Words, split_words, word_rule

# The word cache is cleared when its hash table is half full or its token id pool overflows.
_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_WORDS_AT_A_TIME = 1 << 18

# Preprocessing steps of tokenizers that lowercase, drop whitespace and never merge a letter with
# trailing punctuation. Only these let a text be encoded by concatenating its words' encodings.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_WORD_RULE = word_rule(WHITE_SPACE, lower_case=False)

# The lowest leading byte of any combining mark in UTF-8.
_FIRST_COMBINING_BYTE = 0xCC


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode`` with ``add_special_tokens=False``.

    With a word-level tokenizer, each word is tokenized once and then cached by its 64-bit hash in
    a fixed-size hash table.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_level = _is_word_level(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts yield no ids."""
        if not self.word_level:
            ids, sizes = _flatten_token_ids(
                self._encode_texts(texts.fill_null("").to_pylist())
            )
            return ids, sizes_to_offsets(sizes)
        words = _pretokenize(texts)
        splits = range(_WORDS_AT_A_TIME, len(words.starts), _WORDS_AT_A_TIME)
        encoded_batches = (
            self._recall(words._replace(starts=starts, lengths=lengths))
            for starts, lengths in zip(
                np.split(words.starts, splits), np.split(words.lengths, splits)
            )
        )
        ids, sizes = map(np.concatenate, zip(*encoded_batches))
        return ids, sizes_to_offsets(sizes)[words.bounds]

    def _forget(self) -> None:
        self._table = np.zeros(
            1 << _SLOT_BITS, [("key", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._pool = np.empty(_POOL_IDS, np.uint32)
        # Reserve pool index 0 so that a start of 0 marks a word that has not been encoded yet.
        self._known, self._pooled = 0, 1

    def _recall(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts, encoding cache misses."""
        if 2 * self._known > len(self._table) or len(self._pool) > _POOL_IDS:
            self._forget()
        slots = self._claim_slots(np.maximum(words.hashes(), 1))
        misses = np.flatnonzero(self._table["start"][slots] == 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        unique_misses = misses[first_indices]
        data = words.data.tobytes()
        spans = zip(
            words.starts[unique_misses].tolist(), words.lengths[unique_misses].tolist()
        )
        ids, sizes = _flatten_token_ids(
            self._encode_words([data[start : start + n] for start, n in spans])
        )

        end = self._pooled + len(ids)
        if end > len(self._pool):
            self._pool = np.resize(self._pool, end)
        self._pool[self._pooled : end] = ids
        self._table["start"][new_slots] = self._pooled + sizes_to_offsets(sizes)[:-1]
        self._table["size"][new_slots] = sizes
        self._known, self._pooled = self._known + len(new_slots), end
        entries = self._table.take(slots)
        return (
            self._pool.take(span_indices(entries["start"], entries["size"])),
            entries["size"],
        )

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, inserting new keys into the first free slot."""
        table_keys = self._table["key"]
        slots = (keys >> (64 - _SLOT_BITS)).view(np.int64)
        pending = np.flatnonzero(table_keys[slots] != keys)
        while len(pending):
            to_insert = pending[table_keys[slots[pending]] == 0]
            table_keys[slots[to_insert]] = keys[to_insert]
            pending = pending[table_keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(table_keys)
        return slots

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode words, skipping preprocessing for those with only a-z, where it is a no-op."""
        fast_path_mask = [word.isalpha() and word.islower() for word in words]
        texts = [
            word.decode()
            for word, use_fast_path in zip(words, fast_path_mask)
            if not use_fast_path
        ]
        fallback_ids = iter(self._encode_texts(texts))
        tokenize = self.tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word.decode())]
                if use_fast_path
                else next(fallback_ids)
            )
            for word, use_fast_path in zip(words, fast_path_mask)
        ]

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _is_word_level(config: dict) -> bool:
    added_tokens = (token["content"].encode() for token in config["added_tokens"])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRETOKENIZERS
        and not config["model"].get("dropout")
        and all(
            text[:1] == b"<" and set(text).isdisjoint(b".," + WHITE_SPACE)
            for text in added_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts into words, normalized to reduce distinct words without changing the encoding.

    A leading capital is lowercased, and a trailing period or comma is split into its own word.
    """
    words = split_words(texts, _WORD_RULE)
    data = words.data.copy()
    starts = words.starts
    last = words.starts + words.lengths - 1
    is_capitalized = (data[starts] - ord("A") < 26) & (
        data[starts + 1] < _FIRST_COMBINING_BYTE
    )
    data[starts[is_capitalized]] |= 0x20
    follows_letter = (data[last - 1] | 0x20) - ord("a") < 26
    needs_split = follows_letter & ((data[last] == ord(".")) | (data[last] == ord(",")))

    piece_offsets = sizes_to_offsets(1 + needs_split)
    lengths = np.ones(piece_offsets[-1], np.int64)
    lengths[piece_offsets[:-1]] = words.lengths - needs_split
    piece_starts = np.empty_like(lengths)
    piece_starts[piece_offsets[1:] - 1] = last
    piece_starts[piece_offsets[:-1]] = starts
    return Words(data, piece_starts, lengths, piece_offsets[words.bounds])


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes
