import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewatch.llm.containment_join import TemplateIndex
from sitewatch.llm.license_notices import PHRASES, TEMPLATES
from sitewatch.llm.licenses import scan_licenses
from sitewatch.llm.queries import license_labels
from tests.llm.support import (
    documents,
    ascii_lower,
    edge_case_rows,
    random_text,
    read_table_rows,
)
from tests.support.tables import assert_rows

token_list = st.lists(st.integers(0, 11), min_size=1, max_size=14)
token_lists = st.lists(token_list, min_size=1, max_size=8)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_label_row(doc_id, text):
    """Compute the expected query row by brute force over every word position and block."""
    words = split_words(text)
    phrase_matches = [
        (start, label)
        for label, phrase in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = []
    for label, template_text in TEMPLATES:
        template_words = set(split_words(template_text))
        stride = 1
        while stride < len(split_words(template_text)):
            stride *= 2
        for start in range(0, len(words), stride):
            overlap = len(
                template_words.intersection(words[start : start + 2 * stride])
            )
            template_matches += [(overlap / len(template_words), label)] * (
                10 * overlap >= 9 * len(template_words)
            )
    starts = [start for start, _ in phrase_matches]
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (phrase_matches, phrase_matches + template_matches)
    )
    score = (
        1.0
        if phrase_matches
        else max([containment for containment, _ in template_matches], default=0.0)
    )
    span = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(phrase_matches), *span, *labels, score


@given(token_lists, token_lists, st.sampled_from([10, 50, 70, 80, 100]))
@settings(deadline=None, max_examples=400, database=None)
def test_containment_join_matches_brute_force(templates, blocks, threshold_pct):
    index = TemplateIndex(
        [np.array(tokens) for tokens in templates], 12, threshold_pct / 100
    )
    block_ids = np.repeat(np.arange(len(blocks)), [len(block) for block in blocks])
    expected = {
        (b, t, len(set(block) & set(template)) / len(set(template)))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
        if 100 * len(set(block) & set(template)) >= threshold_pct * len(set(template))
    }
    assert set(zip(*index.join(block_ids, np.concatenate(blocks)))) == expected


def test_sample_labels_match_brute_force(spark, sample_dir):
    expected = [
        expected_label_row(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert {"mit", "apache-2.0", "reserved", "gpl,gpl-3.0"} <= {
        row[6] for row in expected
    }
    assert_rows(license_labels(spark, sample_dir), expected)


def test_handles_reworded_notices_and_edge_case_rows(spark, tmp_path):
    rng, rows = random.Random(4), [
        (50, "ends with all rights"),
        (51, "reserved. CC-BY; cc\nby"),
    ]
    for doc_id, (_, template_text) in enumerate(TEMPLATES):
        words = template_text.split()
        words[rng.randrange(len(words))] = "reworded"
        rows.append(
            (doc_id, "\n".join([random_text(doc_id, 700 + doc_id), *reversed(words)]))
        )
    rows += edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [expected_label_row(*row[:2]) for row in rows]
    assert expected[1] == (51, 5, 2, 1, 3, "cc-by", "cc-by", 1.0)
    assert sum(0 < row[-1] < 1 for row in expected) >= 3
    rounded = [(*row[:-1], round(row[-1], 9)) for row in expected]
    assert_rows(license_labels(spark, str(tmp_path)), rounded)


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    result = scan_licenses(
        documents(spark, [(1, "cc by")]), templates=[("blank", "")], phrases=[]
    )
    assert_rows(result, [(1, 2, (), ())])
