"""Tests that shard sizes stay bounded under id skew and that the task count is capped."""

import pyarrow as pa
import pytest

from stopline.llm.shards import (
    MOST_TASKS_PER_CORE,
    Shards,
    shard_documents,
    add_shard_key,
)
from tests.llm.corpus import make_docs_df, text


def row_counts(shards: Shards):
    return shards.apply(lambda table: pa.table({"rows": [len(table)]}), "rows long")


@pytest.mark.parametrize(
    "crowd",
    [
        [(7, text(seed, 20)) for seed in range(300)],
        [(7, text(0, 20))] * 300,
        [(None, None)] * 300,
    ],
    ids=["one id", "one row", "nulls"],
)
def test_skewed_rows_are_spread_across_shards(spark, crowd):
    docs = [(seed, text(seed, 20)) for seed in range(600)] + crowd
    shards = shard_documents(
        add_shard_key(make_docs_df(spark, docs)), shard_bytes=5_000
    )
    shard_sizes = [shard.rows for shard in row_counts(shards).collect()]
    assert sum(shard_sizes) == len(docs)
    assert max(shard_sizes) < 3 * len(docs) / shards.count


def test_task_count_is_capped_and_shards_are_processed_separately(spark):
    shards = Shards(spark.range(1_000), ["id"], total_bytes=100 << 40)
    counts_df = row_counts(shards)
    max_tasks = MOST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert counts_df.rdd.getNumPartitions() == max_tasks < shards.count
    assert [shard.rows for shard in counts_df.collect()] == [1] * 1_000
