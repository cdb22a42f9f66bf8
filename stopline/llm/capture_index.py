"""A global index of captures by URL key and time, built with an external merge sort.

Each task sorts its captures into runs and splits them at sampled range boundaries. One task per key
range then merges the run segments with a loser tree. The boundaries are full sort keys, so the
captures of a single URL can span multiple ranges, which avoids skew.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    lpad,
    replace,
    struct,
    unhex,
    unix_micros,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from stopline.llm.arrays import sizes_to_offsets, is_run_start, to_list_array
from stopline.llm.loser_tree import merge
from stopline.llm.urls import url_key
from stopline.sources.workspace import scratch_tables, write_table

CAPTURES_PER_RANGE = 250_000
SAMPLES_PER_RANGE = 20


def index_captures(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add `url_key` and a contiguous, zero-based `position` to the rows from `read_archives`.

    Positions are ordered by url_key (bytewise), then captured_at, then archive hash and offset.
    A URL without a host gets an empty key. Each output file is sorted by position.
    """
    spark = captures.sparkSession
    url_key_col = coalesce(url_key(col("url")), lit(""))
    keyed_df = captures.drop("position").withColumn("url_key", url_key_col)
    with scratch_tables(spark, "capture-index") as stage:
        entries = stage(
            keyed_df.select(_sort_key().alias("key"), struct("*").alias("capture"))
        )
        num_entries = entries.count()
        num_ranges = max(
            math.ceil(num_entries / captures_per_range),
            spark.sparkContext.defaultParallelism,
        )
        runs = stage(
            _build_sorted_runs(
                entries, _compute_range_boundaries(entries, num_entries, num_ranges)
            )
        )
        range_sizes = np.zeros(num_ranges, int)
        for range_id, size in runs.groupBy("key_range").sum("size").collect():
            range_sizes[range_id] = size
        range_offsets = sizes_to_offsets(range_sizes)
        merged_df = runs.groupBy("key_range").applyInArrow(
            lambda segments: _merge_range(segments, range_offsets),
            StructType([entries.schema["capture"]]).add("position", "long"),
        )
        return write_table(merged_df.select("capture.*", "position"))


def summarize_capture_history(index: DataFrame) -> DataFrame:
    """Return the first position, capture and version counts, and time range for each URL key."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("n_captures"),
        count_distinct("payload_digest").alias("n_versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def _sort_key() -> Column:
    """Encode the sort columns as an order-preserving binary key."""

    def to_sortable_bytes(value: Column) -> Column:
        return unhex(lpad(F.hex(zeroifnull(value).bitwiseXOR(-(1 << 63))), 16, "0"))

    # Terminate the URL key with two zero bytes, and escape embedded zero bytes to sort after them.
    escaped_url_key = concat(replace("url_key", lit("\0"), lit("\0\1")), lit("\0\0"))
    numeric_cols = [unix_micros("captured_at"), xxhash64("archive"), col("offset")]
    return concat(escaped_url_key.cast("binary"), *map(to_sortable_bytes, numeric_cols))


def _compute_range_boundaries(
    entries: DataFrame, num_entries: int, num_ranges: int
) -> np.ndarray:
    """Sample the keys to choose the lower bound of every range except the first."""
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / max(num_entries, 1))
    sample = entries.select("key").sample(fraction=fraction, seed=0).toArrow()
    sorted_keys = sample.sort_by("key")["key"].to_numpy()
    return (
        sorted_keys[np.arange(1, num_ranges) * len(sorted_keys) // num_ranges]
        if len(sorted_keys)
        else sorted_keys
    )


def _build_sorted_runs(entries: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Sort each Arrow batch into a run, and split it into one segment per key range."""
    broadcast_boundaries = entries.sparkSession.sparkContext.broadcast(boundaries)

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.sort_by("key")
            keys = run["key"].to_numpy(zero_copy_only=False)
            range_ids = np.searchsorted(broadcast_boundaries.value, keys, "right")
            offsets = np.append(np.flatnonzero(is_run_start(range_ids)), len(run))
            columns = [
                range_ids[offsets[:-1]],
                np.diff(offsets),
                to_list_array(run.to_struct_array(), offsets),
            ]
            yield pa.record_batch(columns, ["key_range", "size", "run"])

    schema = StructType.fromDDL("key_range long, size long").add(
        "run", ArrayType(entries.schema)
    )
    return entries.mapInArrow(sort_and_split, schema)


def _merge_range(segments: pa.Table, range_offsets: np.ndarray) -> pa.Table:
    keys, captures = pc.list_flatten(segments["run"]).flatten()
    keys, offsets = (
        keys.to_pylist(),
        sizes_to_offsets(segments["size"].to_numpy()).tolist(),
    )
    runs = [
        zip(keys[start:end], count(start)) for start, end in zip(offsets, offsets[1:])
    ]
    order = [row_index for _, row_index in merge(runs)]
    first_position = range_offsets[segments["key_range"][0].as_py()]
    return pa.table(
        {
            "capture": captures.take(order),
            "position": first_position + np.arange(len(order)),
        }
    )
