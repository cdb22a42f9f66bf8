"""Tests for the quality classifier: SVM solver, edge cases and held-out accuracy."""

import zlib

import numpy as np
import pytest

from stopline.llm import queries
from stopline.llm.quality_classifier import (
    ClassifierConfig,
    classify,
    drop_low_quality,
    fit_classifier,
)
from stopline.llm.svm import fit_hinge, fit_sigmoid, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in generate_words(seed, 40))


TRAINING_DOCS = [
    (seed, text(seed, 40) if seed % 3 else generate_junk_text(seed))
    for seed in range(100, 220)
]
TRAINING_LABELS = [(seed, int(seed % 3 > 0)) for seed, _ in TRAINING_DOCS]


def test_solver_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value])) for value in (-3.0, -0.5, 0.5, 2.0)]
    weights, bias = fit_hinge(rows, np.array([-1, -1, 1, 1]), width=1, cost=100)
    assert (weights[0], bias) == pytest.approx((2, 0), abs=0.15)


def test_sigmoid_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = np.where(rng.random(len(margins)) < sigmoid(3 * margins - 1), 1, -1)
    assert fit_sigmoid(margins, labels) == pytest.approx((3, -1), abs=0.1)


def test_rejects_unseen_junk_and_scores_edge_case_rows(spark):
    docs = TRAINING_DOCS + [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        TRAINING_DOCS[0],
    ]
    docs += [(-1, text(1, 40)), (-2, generate_junk_text(2))]
    labels = TRAINING_LABELS + [
        TRAINING_LABELS[0],
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    input_df = with_conflicting_columns(make_docs_df(spark, docs))
    model = fit_classifier(input_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    predictions = collect_sorted(
        classify(input_df, model, 0.3), "doc_id", "score", "predicted"
    )
    assert len(predictions) == len(docs)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in predictions
    )
    filtered_df = drop_low_quality(input_df, model, 0.3)
    assert filtered_df.schema == input_df.schema
    assert collect_sorted(filtered_df.filter("doc_id < 0"), "doc_id") == [(-1,)]


@pytest.mark.parametrize(
    "fitting", [ClassifierConfig(max_rows=30), ClassifierConfig(max_text_bytes=7_000)]
)
def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, monkeypatch, fitting
):
    sample_sizes = []

    def fit_hinge_spy(rows, *args):
        sample_sizes.append(len(rows))
        return fit_hinge(rows, *args)

    monkeypatch.setattr("stopline.llm.quality_classifier.fit_hinge", fit_hinge_spy)
    docs_df = make_docs_df(spark, TRAINING_DOCS)
    labels_df = spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA)
    single_partition_model, multi_partition_model = (
        fit_classifier(docs_df.repartition(num_partitions), labels_df, fitting)
        for num_partitions in (1, 5)
    )
    assert 20 < sample_sizes[0] <= 30
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_scores_follow_class_prior_with_fewer_than_two_classes(spark, label, low, high):
    docs_df = make_docs_df(spark, TRAINING_DOCS[:9])
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _ in TRAINING_DOCS[:6]], LABELS_SCHEMA
    )
    predictions = classify(docs_df, fit_classifier(docs_df, labels_df), 0.3).collect()
    assert all(low <= row.score <= high for row in predictions)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in predictions.values()
    )
    labels = read_sample_table(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        predictions[doc_id].predicted == label
        for doc_id, label in labels
        if predictions[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.97

    flipped_labels = [
        (doc_id, label ^ predictions[doc_id].held_out) for doc_id, label in labels
    ]
    docs_df = queries.read_documents(spark, sample_dir)
    model = queries.train_quality_model(
        docs_df, spark.createDataFrame(flipped_labels, LABELS_SCHEMA)
    )
    for row in classify(docs_df, model, 0.3).collect():
        assert row.score == predictions[row.doc_id].score
