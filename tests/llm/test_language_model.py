"""Tests for the maximum-entropy model: numerical correctness, exact counts and held-out gain."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stopline.llm import language_model, maxent, queries
from stopline.llm.language_model import TrainingConfig, score_documents
from stopline.llm.maxent import ENDINGS, SMOOTHING, MaxEnt, Tokens
from tests.llm.brute_force import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_words,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)

BASE_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
WORDS = generate_words(0, 300)


@pytest.fixture(scope="module")
def random_model():
    """Return a model of WORDS with random weights and a function that looks up token counts."""
    tokens = Tokens(pa.array([" ".join(WORDS)]))
    vocab_hashes, first_indices, counts = np.unique(
        tokens.hashes, return_index=True, return_counts=True
    )
    masses = counts + SMOOTHING
    masses = np.append(
        np.bincount(tokens.endings[first_indices][40:], masses[40:], ENDINGS),
        masses[:40],
    )
    model = MaxEnt.untrained(vocab_hashes[:40], masses, TrainingConfig().contexts, 6)
    weights = (
        np.random.default_rng(0).normal(size=model.weights.shape).astype(np.float32)
    )
    counts_by_hash = dict(zip(vocab_hashes, counts))
    return (
        replace(model, weights=weights),
        lambda tokens: np.array(
            [counts_by_hash.get(token_hash, 0) for token_hash in tokens.hashes]
        ),
    )


def assert_base_scores(scores_df, docs, held_out_ids):
    actual = collect_sorted(scores_df, *BASE_SCORE_COLUMNS)
    expected = unigram_scores(docs, held_out_ids)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_next_token_probabilities_sum_to_one(random_model):
    model, get_counts = random_model
    next_words = [*set(WORDS), "unseen", ""]
    tokens = Tokens(pa.array([f"{WORDS[0]} {WORDS[1]} {word}" for word in next_words]))
    probabilities = 10 ** model.log10_probabilities(tokens, get_counts(tokens))
    assert probabilities[tokens.places == 2].sum() == pytest.approx(1, abs=1e-5)


def test_gradient_equals_observed_minus_expected_counts(random_model):
    model, get_counts = random_model
    tokens = Tokens(pa.array([" ".join(WORDS)]))
    observed, expected = np.zeros((2, *model.weights.shape))
    model.add_counts(tokens, observed, expected)
    step = 0.01 * np.sign(observed - expected).astype(np.float32)
    log_likelihood_plus, log_likelihood_minus = (
        replace(model, weights=weights)
        .log10_probabilities(tokens, get_counts(tokens))
        .sum()
        for weights in (model.weights + step, model.weights - step)
    )
    predicted_gain = ((observed - expected) * step).sum()
    assert (log_likelihood_plus - log_likelihood_minus) * np.log(
        10
    ) / 2 == pytest.approx(predicted_gain, rel=0.01)


def test_shared_softmax_matches_per_token_results(random_model, monkeypatch):
    model, get_counts = random_model
    tokens = Tokens(pa.array([" ".join(WORDS[:40] * 3), "", " ".join(WORDS[5:30])]))

    def compute_scores_and_counts() -> np.ndarray:
        counts = np.zeros((2, *model.weights.shape))
        model.add_counts(tokens, *counts)
        return np.append(model.log10_probabilities(tokens, get_counts(tokens)), counts)

    batched = compute_scores_and_counts()
    monkeypatch.setattr(maxent, "TOKENS_AT_ONCE", 1)
    np.testing.assert_allclose(
        batched, compute_scores_and_counts(), rtol=1e-5, equal_nan=False
    )


def test_learns_word_order_and_scores_edge_case_rows(spark):
    cycle = [f"w{i}" for i in range(30)] * 3
    docs = [(doc_id, " ".join(cycle[doc_id % 30 :])) for doc_id in range(100, 300)]
    docs += [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs += [(-1, " ".join(cycle)), (-2, " ".join(random.Random(0).sample(cycle, 90)))]
    docs += [(-3, text(1, 20))]
    scores_df = score_documents(
        with_conflicting_columns(make_docs_df(spark, docs)), col("doc_id") < 0
    )
    assert_base_scores(scores_df, docs, {-1, -2, -3})
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    assert all(-np.inf < row.score < 0 for row in rows_by_id.values())
    assert rows_by_id[-2].score < rows_by_id[-1].base_score < 3 * rows_by_id[-1].score


def test_model_is_independent_of_training_task_count(spark, monkeypatch):
    docs_df = make_docs_df(
        spark, [(doc_id, text(doc_id, 30)) for doc_id in range(20)]
    ).repartition(3)

    def compute_scores() -> list[float]:
        scores_df = score_documents(
            docs_df, lit(False), TrainingConfig(hash_bits=6, steps=1)
        )
        return [score for _, score in collect_sorted(scores_df, "doc_id", "score")]

    single_task_scores = compute_scores()
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 210)
    monkeypatch.setattr(language_model, "FAN_IN", 2)
    assert compute_scores() == pytest.approx(single_task_scores, rel=1e-6)


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_documents(
        make_docs_df(spark, [(1, "a b"), (2, None)]), lit(True), TrainingConfig(steps=1)
    )
    assert collect_sorted(scores_df) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    scores_df = queries.language_scores(spark, sample_dir)
    assert_base_scores(scores_df, docs, held_out_ids)
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert set(held_out_pdf.doc_id) == held_out_ids
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.2
