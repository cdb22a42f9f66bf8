"""Optimizer hints and performance helpers. None of them changes query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Lookup rows in this library hold only a few numbers each, so a broadcast is at most 100 MB.
BROADCAST_ROWS, ROW_BYTES = 1_000_000, 100
# Maximum number of 64-bit words in an id bitmap. Ids beyond that range wrap around.
BITMAP_WORDS = 1 << 19


def with_join_hint(lookup_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint the narrow `lookup_df` as a join's build side: broadcast if small, else shuffle hash.

    Pass a known upper bound as `row_count` to skip the count. Spark chooses by file size, and
    would broadcast images that take fifty times as much space in memory as on disk.
    """
    row_count = lookup_df.count() if row_count is None else row_count
    return (
        broadcast(lookup_df)
        if is_broadcastable(row_count)
        else lookup_df.hint("shuffle_hash")
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag rows whose integer `key` may be in `lookup_df`, without shuffling `df`.

    The flag can have false positives but no false negatives.
    """
    word_index = pmod(shiftright(key, 6), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined_df = df.join(broadcast(bitmap), word_index == col("word"), "left")
    return joined_df.withColumn(
        flag_column, zeroifnull("bits").bitwiseAND(bit_mask) != 0
    ).drop("word", "bits")


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique `key` if the scan has too few partitions to use every core.

    Use this when the per-row work far outweighs a shuffle. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def prevent_filter_pushdown(expensive_expr: Column | str) -> Column:
    """Wrap an expression so that filters on the resulting column don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the column's expression into every
    predicate. It doesn't push filters through a generator.
    """
    return explode(array(expensive_expr))


def sort_prefix_hash(key: str) -> Column:
    """Return a hash to place before a string key in sort-based grouping.

    Spark's fast sort path compares a key's first eight bytes, which barely differ across ids and
    location names.
    """
    return xxhash64(key).alias("sort_lead")
