"""Corpus-wide lookups for every word of every document, without shuffling one row per word.

Rows are hash-partitioned into shards of bounded size. Each shard requests each of its distinct keys
once, batched into one binary message per key range. The task that owns a key range receives the
entries from all shards and returns one response per request, with the same entry count and order.
A hot key therefore costs only one entry per shard, and responses are matched by position.

A request must depend only on the set of rows in its shard, so that a shard recomputed after an
executor failure still lines up with its responses.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from stopline.llm.arrays import sizes_to_offsets, is_run_start, to_binary_array
from stopline.llm.words import ROW_BYTES
from stopline.operators.hints import with_join_hint
from stopline.session import temporary_setting
from stopline.sources.workspace import scratch_tables, write_table

# Text bytes per shard. Processing a shard takes about 25 times as much memory.
SHARD_BYTES = 4 << 20
# Shuffle overhead is quadratic in the number of tasks, so one task may process several shards.
FEWEST_TASKS_PER_CORE, MOST_TASKS_PER_CORE = 3, 32
# Sort keys sampled per partition. Spark's default of 100 is too many when the keys are full texts.
SORT_SAMPLE_ROWS = 4
SORT_SAMPLE_SETTING = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
SHARD_MESSAGE_SCHEMA = "shard int, key_range int, content binary"

# A shard's distinct 64-bit hashes in ascending order, and one record per hash.
ShardRequest = tuple[np.ndarray, np.ndarray]


class Shards:
    """Hash-partitions `rows`, about `total_bytes` in size, into shards by the `key_cols` columns.

    Rows with the same key must fit in one shard. For documents, `shard_documents` ensures this.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        total_bytes: int,
        shard_bytes: int = SHARD_BYTES,
    ):
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(total_bytes / shard_bytes), FEWEST_TASKS_PER_CORE * num_cores
        )
        self.schema = rows.schema
        self._tasks = min(self.count, MOST_TASKS_PER_CORE * num_cores)
        self._rows = rows.withColumn(
            "shard", pmod(xxhash64(*key_cols), self.count).cast("int")
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *responses: DataFrame,
    ) -> DataFrame:
        """Call `func` on each shard with its rows and its payload from each of `responses`."""
        if not responses:
            return self._dealt(self._rows, "shard").applyInArrow(
                lambda rows: func(rows), schema
            )
        steps = range(len(responses))
        messages_df = responses[0].withColumn("step", lit(0))
        for step in steps[1:]:
            messages_df = messages_df.union(
                responses[step].withColumn("step", lit(step))
            )

        def apply_with_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("key_range")
            step_ids = messages["step"].to_numpy()
            return func(
                rows,
                *(
                    _concat_payloads(messages.filter(step_ids == step))
                    for step in steps
                ),
            )

        cogrouped = self._dealt(self._rows, "shard").cogroup(
            self._dealt(messages_df, "shard")
        )
        return cogrouped.applyInArrow(apply_with_responses, schema)

    def ask(
        self, request_fn: Callable[..., ShardRequest], *responses: DataFrame
    ) -> DataFrame:
        """Build each shard's request messages. `request_fn` is called like `func` in `apply`."""
        num_ranges = self.count

        def build_requests(rows: pa.Table, *payloads: bytes) -> pa.Table:
            keys, entries = request_fn(rows, *payloads)
            key_ranges = ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int32)
            range_starts = np.flatnonzero(is_run_start(key_ranges))
            return pa.table(
                {
                    "shard": np.full(
                        len(range_starts), rows["shard"][0].as_py(), np.int32
                    ),
                    "key_range": key_ranges[range_starts],
                    "content": to_binary_array(
                        entries, np.append(range_starts, len(keys))
                    ),
                }
            )

        return self.apply(build_requests, SHARD_MESSAGE_SCHEMA, *responses)

    def answer(
        self,
        requests: DataFrame,
        dtype: np.dtype,
        response_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Respond to `requests`. `response_fn` maps a key range's entries to one result each."""

        def build_responses(messages: pa.Table) -> pa.Table:
            payloads = messages["content"].to_pylist()
            sizes = np.array([len(payload) for payload in payloads]) // dtype.itemsize
            responses = to_binary_array(
                response_fn(np.frombuffer(b"".join(payloads), dtype)),
                sizes_to_offsets(sizes),
            )
            return messages.drop_columns("content").append_column("content", responses)

        return self._dealt(requests, "key_range").applyInArrow(
            build_responses, SHARD_MESSAGE_SCHEMA
        )

    def summarize(
        self,
        requests: DataFrame,
        dtype: np.dtype,
        aggregate_fn: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `aggregate_fn` to the entries of each key range and return the resulting rows."""
        return self._dealt(requests, "key_range").applyInArrow(
            lambda messages: aggregate_fn(
                np.frombuffer(_concat_payloads(messages), dtype)
            ),
            schema,
        )

    def _dealt(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group by `id_col`, assigning ids to tasks round-robin to avoid hash partitioning skew.

        `toDF` creates new column ids, so Spark doesn't treat two uses of the rows as a self-join.
        """
        return (
            rows.repartitionById(self._tasks, id_col)
            .toDF(*rows.columns)
            .groupBy(id_col)
        )


def add_shard_key(docs: DataFrame) -> DataFrame:
    """Add the shard key `lot`: the doc_id, or a hash of the text when doc_id is null."""
    return docs.withColumn("lot", coalesce("doc_id", xxhash64("text")))


def shard_documents(rows: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
    """Shard rows that have `text` and `lot` columns, adding a `version` column.

    Rows with the same `lot` go to one shard and get version 0. A key too large for one shard is
    salted: its rows get unique versions, increasing in text order, and spread across all shards.
    """
    row_bytes = zeroifnull(octet_length("text")).cast("long") + ROW_BYTES
    key_sizes_df = rows.groupBy("lot").agg(
        F.sum(row_bytes).alias("bytes"),
        ((count("*") > 1) & (F.sum(row_bytes) > shard_bytes)).alias("is_crowded"),
    )
    total_bytes, num_skewed_keys = key_sizes_df.agg(
        F.sum("bytes"), count_if("is_crowded")
    ).first()
    versioned_df = rows.withColumn("version", lit(0).cast("long"))
    if num_skewed_keys:
        skewed_keys_df = with_join_hint(
            write_table(key_sizes_df.filter("is_crowded").select("lot")),
            num_skewed_keys,
        )
        salted_df = _number_rows_by_text(rows.join(skewed_keys_df, "lot", "left_semi"))
        versioned_df = versioned_df.join(
            skewed_keys_df, "lot", "left_anti"
        ).unionByName(salted_df)
    return Shards(versioned_df, ["lot", "version"], total_bytes or 0, shard_bytes)


def _number_rows_by_text(rows: DataFrame) -> DataFrame:
    """Assign unique, increasing versions in (lot, text) order.

    A temporary id breaks ties between duplicate rows, so the sort can split them across tasks.
    """
    spark = rows.sparkSession
    row_id = monotonically_increasing_id()
    with (
        scratch_tables(spark, "versions") as stage,
        temporary_setting(spark, SORT_SAMPLE_SETTING, SORT_SAMPLE_ROWS),
    ):
        sorted_df = stage(rows.withColumn("version", row_id)).orderBy(
            "lot", "text", "version"
        )
        return write_table(sorted_df.withColumn("version", row_id))


def _concat_payloads(messages: pa.Table) -> bytes:
    return b"".join(messages["content"].to_pylist())
