import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitewatch.llm import language
from sitewatch.llm.queries import HELD_OUT, document_languages, read_table
from tests.llm.support import documents, edge_case_rows, random_text, read_table_rows
from tests.support.tables import assert_rows, row_multiset

# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "abcde", "ωω": "αβγδε"}


def reference_profile(text):
    def sign_vector(letter, shift):
        bits = np.unpackbits(language.letter_vectors(np.array([ord(letter)])))
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    total = np.zeros(language.DIMENSIONS)
    for (a, b, c), count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        total += (
            round(4 * math.sqrt(count))
            * sign_vector(a, 2)
            * sign_vector(b, 1)
            * sign_vector(c, 0)
        )
    return total / (np.linalg.norm(total) or 1)


def test_batch_embeddings_match_per_text_reference():
    texts = ["The cat, the  HAT.", "", "12 !", "é", "ab ba 𠀋布", random_text(1, 200)]
    expected = np.array([reference_profile(text) for text in texts])
    assert language.embed_texts(pa.array(texts)) == pytest.approx(expected)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = document_languages(spark, sample_dir).toArrow()
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert len(result) == len(true_labels)
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.98
    )

    docs = read_table(spark, sample_dir, "documents").repartition(3)
    mislabelled = docs.selectExpr(
        "doc_id", "text", f"if({HELD_OUT}, 'xx', lang) AS lang"
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert row_multiset(document_languages(spark, str(tmp_path))) == row_multiset(
        result
    )


def test_handles_edge_case_rows_long_texts_and_unknown_scripts(spark):
    training_rows = [
        (n, random_text(n, 50, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]
    mostly_greek = (
        f"{random_text(1, 3, 'abcde')} {'1 ' * 200_000} {random_text(2, 500, 'αβγδε')}"
    )
    other_rows = [
        (30, mostly_greek),
        (31, random_text(3, 50, "жзклм")),
        (32, "123", "digits"),
    ]
    docs = documents(
        spark, [*training_rows, *other_rows, *(row[:2] for row in edge_case_rows())]
    )
    prototypes = language.learn_prototypes(docs, sample_per_language=5)
    assert prototypes.languages == [*ALPHABETS]

    result = language.identify_languages(docs, prototypes).collect()
    assert len(result) == docs.count()
    assert all(0 <= row.score <= 1 for row in result)
    assert [row.lang_pred for row in result if row.doc_id == 30] == ["ωω"]
    undetermined = {
        row.doc_id for row in result if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined == {32, 1000, 1001, 1002, 1003, 1005, None}

    filtered_docs = language.filter_known_languages(docs, prototypes, min_score=0.3)
    assert row_multiset(filtered_docs) == row_multiset(
        docs.filter("doc_id BETWEEN 0 AND 30")
    )


@pytest.mark.parametrize("rows", [[], [(1, "no language given")]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs = documents(spark, rows)
    result = language.identify_languages(docs, language.learn_prototypes(docs))
    assert_rows(result, [(row[0], "und", 0.0) for row in rows])
