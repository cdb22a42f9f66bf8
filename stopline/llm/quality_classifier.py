"""NBSVM quality classifier: a linear SVM over n-grams scaled by Naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Spark counts n-grams per class across all
labelled documents. The SVM is fitted on a bounded sample, and the fixed-size model is broadcast to
score the corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from stopline.llm.arrays import sizes_to_offsets, flatten_list_array, to_list_array
from stopline.llm.ngram_features import (
    NUM_FEATURES,
    extract_binary_features,
    scale_features,
)
from stopline.llm.svm import SparseRow, fit_hinge, fit_sigmoid, sigmoid
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import slice_text_batches
from stopline.operators.hints import with_join_hint


@dataclass(frozen=True)
class ClassifierConfig:
    """Training parameters. `max_rows` and `max_text_bytes` bound the solver's in-memory sample."""

    max_rows: int = 20_000
    max_text_bytes: int = 32 << 20
    # SVM cost parameter (C): the weight of the hinge loss relative to the regularization term.
    cost: float = 1.0
    # Additive smoothing: pseudo-documents per n-gram, split in proportion to the class sizes.
    smoothing: float = 2.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. Weights and bias give the log-odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> QualityModel:
    """Train a classifier on the texts in `docs`. `labels` has two columns: an id and a 0/1 label.

    Other label values, null ids and ids with no matching document are ignored. If an id has several
    labels, the lowest is used. With no labels every score is 0.5; with a single class, all scores
    are biased toward that class.
    """
    labels = labels.toDF("doc_id", "label").withColumn(
        "label", col("label").try_cast("int")
    )
    labels = labels.filter(col("label").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    labelled_df = select_id_and_text(docs).join(with_join_hint(labels), "doc_id")
    ratios = _log_count_ratios(labelled_df, config.smoothing)
    vectors, targets = _build_feature_vectors(
        _sample_training_rows(labelled_df, config), ratios
    )
    weights, bias = fit_hinge(vectors, targets, NUM_FEATURES, config.cost)
    margins = np.array(
        [weights[features] @ values + bias for features, values in vectors]
    )
    slope, intercept = fit_sigmoid(margins, targets)
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def classify(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if score >= `threshold`.

    The score depends only on the text. Null or blank text is scored from the bias alone.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows with a score of at least `threshold`."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        ratios, weights, bias = broadcast_model.value
        logits = [np.zeros(0)]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            text_indices, features = extract_binary_features(batch["text"])
            terms = weights[features] * scale_features(text_indices, features, ratios)
            logits.append(bias + np.bincount(text_indices, terms, len(batch)))
        return pa.array(sigmoid(np.concatenate(logits)))

    return predict_probability(col("text").cast("string"))


def _log_count_ratios(labelled_df: DataFrame, smoothing: float) -> np.ndarray:
    """Return each feature's log ratio of smoothed document frequency in class 1 to class 0."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at index NUM_FEATURES holds the document count of each class.
        counts = np.zeros((NUM_FEATURES + 1, 2), int)
        for batch in slice_text_batches(batches):
            text_indices, features = extract_binary_features(batch["text"])
            labels = batch["label"].to_numpy()
            np.add.at(counts.reshape(-1), 2 * features + labels[text_indices], 1)
            counts[NUM_FEATURES] += np.bincount(labels, minlength=2)
        seen = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([seen, *counts[seen].T], ["feature", "zeros", "ones"])

    partial_df = labelled_df.drop("doc_id").mapInArrow(
        count_features, "feature long, zeros long, ones long"
    )
    totals = partial_df.groupBy("feature").sum("zeros", "ones").toArrow()
    counts = np.zeros((2, NUM_FEATURES + 1))
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    class_sizes = counts[:, NUM_FEATURES:] + 1
    frequencies = counts[:, :NUM_FEATURES] / class_sizes + smoothing / class_sizes.sum()
    return np.log(frequencies[1] / frequencies[0])


def _sample_training_rows(
    labelled_df: DataFrame, config: ClassifierConfig
) -> DataFrame:
    """Sample labelled rows deterministically in id hash order, up to the row and byte limits."""
    sizes_df = labelled_df.groupBy("doc_id").agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0)).alias("bytes")
    )
    candidates = sizes_df.filter(col("bytes") <= config.max_text_bytes).orderBy(
        xxhash64("doc_id")
    )
    candidates = candidates.limit(config.max_rows).toArrow()
    cum_rows, cum_bytes = (
        np.cumsum(column.to_numpy()) for column in candidates.columns[1:]
    )
    within_limits = (cum_rows <= config.max_rows) & (cum_bytes <= config.max_text_bytes)
    sampled_ids = [
        (doc_id,) for doc_id in candidates["doc_id"].filter(within_limits).to_pylist()
    ]
    sampled_ids_df = labelled_df.sparkSession.createDataFrame(
        sampled_ids, "doc_id long"
    )
    return labelled_df.join(with_join_hint(sampled_ids_df, len(sampled_ids)), "doc_id")


def _build_feature_vectors(
    sample_df: DataFrame, ratios: np.ndarray
) -> tuple[list[SparseRow], np.ndarray]:
    """Collect the sample's sparse feature vectors and -1/+1 labels, ordered by id."""
    broadcast_ratios = sample_df.sparkSession.sparkContext.broadcast(ratios)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_indices, features = extract_binary_features(batch["text"])
            values = scale_features(
                text_indices, features, broadcast_ratios.value
            ).astype(np.float32)
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            batch = batch.drop_columns("text")
            batch = batch.append_column(
                "features", to_list_array(features.astype(np.int32), offsets)
            )
            yield batch.append_column("values", to_list_array(values, offsets))

    sort_keys = ["doc_id", "text_hash"]
    sample_df = sample_df.withColumn("text_hash", xxhash64("text")).select(
        *sort_keys, "label", "text"
    )
    schema = "doc_id long, text_hash long, label int, features array<int>, values array<float>"
    rows = []
    for batch in sample_df.mapInArrow(vectorize, schema).toArrow().to_batches():
        (features, sizes), (values, _) = flatten_list_array(
            batch["features"]
        ), flatten_list_array(batch["values"])
        vectors = zip(
            *(
                np.split(array, sizes_to_offsets(sizes)[1:-1])
                for array in (features, values)
            )
        )
        rows += zip(
            *(batch[name].to_pylist() for name in [*sort_keys, "label"]), vectors
        )
    rows.sort(key=lambda row: row[:2])
    return [row[3] for row in rows], np.array([2.0 * row[2] - 1 for row in rows])
