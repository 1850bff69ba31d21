"""Toxicity classifier tests. Made-up words stand in for toxic terms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sitewatch.llm import text_cnn, toxicity
from sitewatch.llm.queries import toxicity_scores
from tests.llm.support import documents, edge_case_rows, random_text, read_table_rows
from tests.support.brute_force import area_under_curve
from tests.support.tables import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def non_toxic_text(seed, num_words=30):
    return random_text(seed, num_words, "abc")


def train_model(texts, labels):
    return text_cnn.train(text_cnn.word_features(pa.array(texts)), np.array(labels))


def test_gradients_match_finite_differences():
    texts = ["aa bb cc", "bb cc dd", "cc aa dd", "dd"]
    labels = np.array([1, 0, 1, 0])
    features = text_cnn.word_features(pa.array(texts))
    model = text_cnn.train(features, 1 - labels)
    model.filters, model.output = model.filters.astype(float), model.output / 20
    windows = model.strongest_windows(features)

    def compute_loss():
        probabilities = model.forward(windows)[0]
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    for name, gradient in model.gradients(windows, labels)[0].items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        getattr(model, name)[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_wide_filters_learn_word_order():
    texts = [
        f"{non_toxic_text(n, 6)} {('snark you', 'you snark')[n % 2]} {non_toxic_text(-n - 1000, 6)}"
        for n in range(500)
    ]
    model = train_model(texts[:400], np.arange(400) % 2)
    predicted = model.predict(text_cnn.word_features(pa.array(texts[400:]))) >= 0.5
    assert (predicted == np.arange(100) % 2).mean() >= 0.95


def test_held_out_sample_meets_accuracy_and_auc_targets(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scored = toxicity_scores(spark, sample_dir).collect()
    assert len(scored) == len(read_table_rows(sample_dir, "documents"))
    held_out = [
        (labels[row.doc_id], row)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([label == row.predicted for label, row in held_out]) >= 0.93
    assert (
        area_under_curve(*zip(*((label, row.score) for label, row in held_out))) >= 0.9
    )


def test_score_uses_full_text_and_ignores_metadata(spark):
    rows = [(n, non_toxic_text(n) + " Grobnak!" * (n % 2), "en") for n in range(120)]
    long_text = non_toxic_text(7, 30_000)
    rows += [(200, long_text, "en"), (201, f"{long_text} grobnak", "en")]
    rows += [(202, f"{long_text} grobnak", "fr", "elsewhere"), *edge_case_rows()]
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (None, 1),
        (1000, 0),
        (1001, None),
    ]
    scored = toxicity.detect_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored = scored.collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows)
    assert {row.doc_id for row in scored if row.flagged} == {
        *range(1, 120, 2),
        201,
        202,
    }
    assert scores[201] == scores[202]
    assert 0 <= scores[1000] == scores[1001] < 0.5


def test_calibrates_threshold_per_language(spark):
    class_scores = {"shy": (0.105, 0.305), "loud": (0.705, 0.905), "plain": (0.0, 1.0)}
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in class_scores.items()
        for n in range(20)
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(rows_with_ids, ["doc_id", "lang", "score", "toxic"])
    thresholds = toxicity.calibrate_thresholds(df.drop("toxic"), df)
    assert_rows(
        thresholds, [("shy", 0.3, 1.0), ("loud", 0.71, 1.0), ("plain", 0.5, 1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_flags_nothing_without_labels(spark, rows):
    scored = toxicity.detect_toxicity(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_rows(
        scored.select("doc_id", col("flagged")), [(row[0], False) for row in rows]
    )
