"""Score documents with a maximum-entropy language model trained on the corpus itself.

The vocabulary grows with the corpus, so it stays distributed: each document shard looks up the
counts of its own tokens. The weights have a fixed size and are broadcast. They are trained for one
epoch, split into a few synchronous gradient steps, so the model does not depend on partitioning or
on executor failures.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, spark_partition_id

from stopline.llm.arrays import to_structured_array
from stopline.llm.maxent import ENDINGS, FREQUENT_TOKENS, SMOOTHING, MaxEnt, Tokens
from stopline.llm.shards import ShardRequest, shard_documents, add_shard_key
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import slice_text_batches
from stopline.sources.workspace import scratch_tables, write_table

# Target tokens per task in each step, large enough that a task reads more data than it outputs.
TOKENS_PER_TASK = 3_000_000
# Bytes of text processed at a time. Larger slices let more tokens share a softmax computation.
TRAINING_SLICE_BYTES = 3 << 20
# Tree aggregation: each partial sum combines the counts of FAN_IN tasks, and its blocks are
# distributed across TASKS_PER_SUM tasks.
FAN_IN, TASKS_PER_SUM = 128, 24
BLOCK_COUNTS = "block long, counts binary"
TOKEN_COUNT = np.dtype([("token", "<u8"), ("count", "<u4"), ("ending", "<u2")])
VOCABULARY = "token long, count long, ending int"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Feature definitions and training hyperparameters."""

    # Lookback distances for each feature. The defaults are bigram, trigram and skip-bigram.
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    # Each feature has 2^hash_bits hash slots of 128 bytes.
    hash_bits: int = 14
    # Number of gradient steps the training data is split across.
    steps: int = 6
    learning_rate: float = 0.6
    # Pseudo-count that damps updates, as if each weight already had this many correct predictions.
    damping: float = 2.0


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and two log10
    probabilities of the text: base_score from unigram counts with add-0.5 smoothing, and score
    from the model. Both map all out-of-vocabulary tokens to a single unknown token.

    Null text is treated as empty. Duplicate rows and rows with a null id are included. If there is
    no training data, every token is unknown and both scores are 0.
    """
    rows = add_shard_key(
        select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out"))
    )
    shards = shard_documents(rows)
    with scratch_tables(docs.sparkSession, "language-model") as stage:
        shard_counts = stage(shards.ask(_count_tokens))
        vocabulary = stage(
            shards.summarize(
                shard_counts, TOKEN_COUNT, _build_vocabulary_table, VOCABULARY
            )
        )
        model, total_tokens = _init_unigram_model(vocabulary, config)
        model = _train(model, rows.filter(~col("held_out")), total_tokens, config)
        with _broadcast_model(model, docs.sparkSession) as shared:
            scores = shards.apply(
                lambda rows, counts: _score_rows(MaxEnt(**shared.value), rows, counts),
                SCORES,
                shards.answer(shard_counts, TOKEN_COUNT, _sum_corpus_counts),
            )
            leading_cols = scores.columns[:-2]
            score_cols = scores.columns[-2:]
            train_tokens = lit(total_tokens).cast("long").alias("train_tokens")
            return write_table(scores.select(*leading_cols, train_tokens, *score_cols))


def _count_tokens(rows: pa.Table) -> ShardRequest:
    """Return each distinct token in a shard with its count in the shard's training rows."""
    tokens = Tokens(rows["text"])
    keys, inverse = np.unique(tokens.hashes, return_inverse=True)
    train_mask = ~rows["held_out"].to_numpy()[tokens.texts]
    endings = np.empty(len(keys), np.uint16)
    endings[inverse] = tokens.endings
    return keys, to_structured_array(
        TOKEN_COUNT, keys, np.bincount(inverse, train_mask), endings
    )


def _sum_corpus_counts(entries: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(entries["token"], return_inverse=True)
    return np.bincount(inverse, entries["count"]).astype(int)[inverse]


def _build_vocabulary_table(entries: np.ndarray) -> pa.Table:
    entries = entries[entries["count"] > 0]
    tokens, inverse = np.unique(entries["token"].view(np.int64), return_inverse=True)
    endings = np.empty(len(tokens), np.int32)
    endings[inverse] = entries["ending"]
    counts = np.bincount(inverse, entries["count"]).astype(int)
    return pa.table({"token": tokens, "count": counts, "ending": endings})


def _init_unigram_model(
    vocabulary: DataFrame, config: TrainingConfig
) -> tuple[MaxEnt, int]:
    """Return the initial unigram model and the total number of training tokens."""
    top_tokens = (
        vocabulary.orderBy(desc("count"), "token").limit(FREQUENT_TOKENS).collect()
    )
    tokens, counts, endings = np.array(top_tokens, np.int64).reshape(-1, 3).T
    masses, total_tokens = np.zeros(ENDINGS), 0
    by_ending = vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*"))
    for ending, count, num_distinct in by_ending.collect():
        masses[ending] = count + SMOOTHING * num_distinct
        total_tokens += count
    np.subtract.at(masses, endings, counts + SMOOTHING)
    order = np.argsort(tokens.view(np.uint64))
    frequent_hashes = tokens.view(np.uint64)[order]
    masses = np.append(masses, counts[order] + SMOOTHING)
    return (
        MaxEnt.untrained(frequent_hashes, masses, config.contexts, config.hash_bits),
        total_tokens,
    )


def _train(
    model: MaxEnt, rows: DataFrame, total_tokens: int, config: TrainingConfig
) -> MaxEnt:
    """Run gradient ascent with per-weight learning rates that shrink as feature counts grow."""
    num_tasks = max(1, math.ceil(total_tokens / config.steps / TOKENS_PER_TASK))
    model = replace(model, weights=model.weights.copy())
    weights = model.weights.reshape(-1, model.weights.shape[2])
    running_counts = np.zeros_like(weights)
    for step in range(config.steps):
        minibatch = rows.filter(pmod(F.hash("lot"), config.steps) == step).select(
            "text"
        )
        running_counts /= 2
        with _broadcast_model(model, rows.sparkSession) as shared:
            block_sums = _tree_sum_blocks(
                _compute_feature_counts(shared, minibatch.coalesce(num_tasks)),
                num_tasks,
            )
            for block, counts in block_sums.collect():
                observed, expected = np.frombuffer(counts, np.float32).reshape(2, -1)
                running_counts[block] += (observed + expected) / 2
                learning_rates = config.learning_rate / (
                    running_counts[block] + config.damping
                )
                weights[block] += learning_rates * (observed - expected)
    return model


@contextmanager
def _broadcast_model(model: MaxEnt, spark: SparkSession) -> Iterator[Broadcast]:
    """Broadcast the model's fields and destroy the broadcast variable on exit."""
    shared = spark.sparkContext.broadcast(vars(model))
    try:
        yield shared
    finally:
        shared.destroy()


def _compute_feature_counts(shared: Broadcast, minibatch: DataFrame) -> DataFrame:
    """Compute each partition's observed and expected counts, one block per feature and choice."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEnt(**shared.value)
        counts = np.zeros((2, *model.weights.shape))
        for batch in slice_text_batches(batches, TRAINING_SLICE_BYTES):
            model.add_counts(Tokens(batch["text"]), *counts)
        for block, block_counts in enumerate(
            counts.reshape(2, -1, counts.shape[-1]).swapaxes(0, 1)
        ):
            yield pa.record_batch(
                {
                    "block": [block],
                    "counts": [block_counts.astype(np.float32).tobytes()],
                }
            )

    return minibatch.mapInArrow(count_features, BLOCK_COUNTS)


def _tree_sum_blocks(blocks: DataFrame, num_partials: int) -> DataFrame:
    """Tree-aggregate the counts from `num_partials` partitions into one row per block."""

    def sum_counts(group: pa.Table) -> pa.Table:
        counts = [
            np.frombuffer(partial.as_buffer(), np.float32)
            for partial in group["counts"]
        ]
        total = np.sum(counts, axis=0, dtype=float).astype(np.float32)
        return (
            group[:1]
            .drop_columns("counts")
            .append_column("counts", [[total.tobytes()]])
        )

    blocks = blocks.withColumn("sender", spark_partition_id())
    while True:
        num_partials = math.ceil(num_partials / FAN_IN)
        blocks = (
            blocks.withColumn("sender", col("sender") % num_partials)
            .repartition(TASKS_PER_SUM * num_partials, "sender", "block")
            .groupBy("sender", "block")
            .applyInArrow(sum_counts, f"{BLOCK_COUNTS}, sender int")
        )
        if num_partials == 1:
            return blocks.drop("sender")


def _score_rows(
    model: MaxEnt, rows: pa.Table, distinct_token_counts: bytes
) -> pa.Table:
    tokens = Tokens(rows["text"])
    _, inverse = np.unique(tokens.hashes, return_inverse=True)
    counts = np.frombuffer(distinct_token_counts, int)[inverse]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": tokens.counts,
            "n_known": tokens.sum_by_text(counts > 0).astype(int),
            "base_score": tokens.sum_by_text(
                np.log10((counts + SMOOTHING) / model.masses.sum())
            ),
            "score": tokens.sum_by_text(model.log10_probabilities(tokens, counts)),
        }
    )
