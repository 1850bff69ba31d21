"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import re

import pytest

from sitewatch.llm import decontamination
from sitewatch.llm.queries import benchmark_leaks
from tests.llm.support import documents, edge_case_rows, random_text, read_table_rows
from tests.support.tables import assert_rows, row_multiset

ITEMS_SCHEMA = "item_id long, text string"

FORMAT_QUESTION = (
    "{0} walks {2} {4} to see {1}, and then {0} runs {3} {4} back with {1}. How far is it?"
).format
QUESTION = FORMAT_QUESTION("Tom", "Ann", 3, 5, "km")
RIDDLE = "what has keys but opens no locks and has space but no room and lets you enter but not go in"
SHORT_QUESTION = "name the smallest prime number"


def pad_with_random_text(text, seed=1):
    return f"{random_text(seed, 30)}\n{text} {random_text(seed + 1, 30)}"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, QUESTION),
        (2, RIDDLE),
        (9, RIDDLE),
        (3, SHORT_QUESTION),
        (4, None),
        (5, "x"),
        (None, ""),
    ]
    return spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
        "*", "'extra' AS doc_id"
    )


def test_flags_copies_and_variants_but_not_near_misses(spark, benchmark):
    copy = (True, False)
    variant = (True, True)
    clean = (False, False)
    cases = [
        (QUESTION, copy, 1),
        (QUESTION.upper(), copy, 1),
        (
            FORMAT_QUESTION("Émile", "Mary Jo", "1,200.5", "twenty two", "miles"),
            variant,
            1,
        ),
        (FORMAT_QUESTION("Li", "Bo", 8, 8, "m"), variant, 1),
        (
            FORMAT_QUESTION("Li", "Bo", 8, 9, "m").replace("then Li", "then Sam"),
            clean,
            None,
        ),
        (FORMAT_QUESTION("Li", "Li", 8, 9, "m"), clean, None),
        (f"“{RIDDLE.replace(' ', ', ')}”", copy, 2),
        (RIDDLE.replace("space", "spaces"), copy, 2),
        (" ".join(RIDDLE.split()[3:16]), copy, 2),
        (" ".join(RIDDLE.split()[3:15]), clean, None),
        (" ".join(RIDDLE.split()[:9] * 5), clean, None),
        (SHORT_QUESTION, copy, 3),
        (SHORT_QUESTION.replace("smallest", "largest"), clean, None),
    ]
    rows = [(n, pad_with_random_text(text, n)) for n, (text, *_) in enumerate(cases)]
    rows += [(50, f"{random_text(5, 50_000)} {RIDDLE}"), *edge_case_rows()]
    expected = [(n, *flags, item_id) for n, (_, flags, item_id) in enumerate(cases)]
    expected += [(50, *copy, 2), *((row[0], *clean, None) for row in edge_case_rows())]
    result = decontamination.find_contamination(documents(spark, rows), benchmark)
    assert_rows(result.drop("matched_words"), expected)


def test_locates_leaked_passages_and_drops_contaminated_documents(spark, benchmark):
    duplicate_row = (1, f"{pad_with_random_text(RIDDLE)} {SHORT_QUESTION}")
    docs = documents(
        spark, [duplicate_row, duplicate_row, (2, "clean"), (None, RIDDLE)]
    )
    passages = [(1, 30, 51, 21, (2,)), (1, 81, 86, 5, (3,)), (None, 0, 21, 21, (2,))]
    assert_rows(
        decontamination.find_leaked_passages(docs, benchmark).drop("verbatim"), passages
    )
    assert row_multiset(
        decontamination.drop_contaminated(docs, benchmark)
    ) == row_multiset(docs.filter("doc_id = 2"))


def test_sample_contamination_is_consistent_with_ngram_overlap(spark, sample_dir):
    def ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def overlapping_ids(n):
        benchmark_ngrams = set().union(*(ngrams(row["text"], n) for row in items))
        return {
            row["doc_id"] for row in docs if benchmark_ngrams & ngrams(row["text"], n)
        }

    docs, items = (
        read_table_rows(sample_dir, name) for name in ("documents", "benchmark")
    )
    result = benchmark_leaks(spark, sample_dir).collect()
    assert len(result) == len(docs)
    assert (
        set()
        < overlapping_ids(13)
        <= {row.doc_id for row in result if row.contaminated}
        <= overlapping_ids(8)
    )


def test_empty_inputs_report_no_contamination(spark, benchmark):
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).count() == 0
    )
    result = decontamination.find_contamination(
        documents(spark, [(1, RIDDLE)]), benchmark.limit(0)
    )
    assert_rows(result, [(1, False, 0, False, None)])
