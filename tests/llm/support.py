"""Synthetic documents and pure-Python reference implementations for testing corpus operators."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.brute_force import connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size score count copies weight target rate node hub block slice lot mass
    kept start hash cell prefix vector threshold toxic part offset place before""".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(num_words)
    )


def replace_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "42 !?",
    "x",
    "\0",
    "É𠀋 ß İ",
    "y" * 300_000,
    random_text(0, 40_000),
]


def edge_case_rows(first_id=1000):
    """Return rows covering edge-case texts, negative and very large ids, a duplicate, and nulls."""
    rows = [(first_id + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-7, "below zero", "en", ""), (2**62 + 1, "far above", "en", "")]
    return [*rows, rows[-1], (None, None, None, None), (None, "no id", "en", "")]


def documents(spark, rows):
    """Build a documents DataFrame, with optional lang and source, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd name")}
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text, width=5):
    words = split_on_whitespace(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def duplicate_groups(rows, threshold_pct):
    """Cluster near-duplicates by Jaccard similarity.

    Return (id, shingle count, canonical id, is canonical) for each row, where the canonical id is
    the smallest id in the row's connected component.
    """
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text, *_ in rows if doc_id is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    canonical_ids = {
        doc_id: min(group)
        for doc_id, group in connected_components(shingle_sets, edges).items()
    }
    return [
        (n, len(shingles(text)), canonical_ids.get(n), n == canonical_ids.get(n))
        for n, text, *_ in rows
    ]
