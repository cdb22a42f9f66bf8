"""Distributed ranking and row numbering that avoid shuffling a whole group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stopline.sources.workspace import materialize


def compute_score_ranks(df: DataFrame, score_col: str) -> DataFrame:
    """Rank each distinct positive integer score, for joining back on `score_col`.

    `rank` is 1 plus the number of rows with a higher score. `score_so_far` is the cumulative sum
    of the scores of all rows with an equal or higher score.

    Scores that sum to n have at most sqrt(2n) distinct values. These are bucketed by powers of two
    and each bucket is ranked independently, offset by an extra null-score row that holds the totals
    of all higher buckets.
    """
    score_totals = df.groupBy(score_col).agg(
        count("*").alias("rows"), F.sum(score_col).alias("points")
    )
    score_bucket = floor(log2(score_col))
    bucketed_df = (
        score_totals.withColumn("band", explode(sequence(lit(0), score_bucket)))
        .groupBy(
            "band", when(col("band") == score_bucket, col(score_col)).alias(score_col)
        )
        .agg(F.sum("rows").alias("rows"), F.sum("points").alias("points"))
    )
    cumulative_window = Window.partitionBy("band").orderBy(desc_nulls_first(score_col))
    return bucketed_df.select(
        score_col,
        (F.sum("rows").over(cumulative_window) - col("rows") + 1).alias("rank"),
        F.sum("points").over(cumulative_window).alias("score_so_far"),
    ).filter(col(score_col).isNotNull())


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    index_col: str,
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based row index per group, and the size of the largest group.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by their
    group's row count in earlier partitions. Ties are broken arbitrarily; materializing the rows
    keeps that order stable.
    """
    sorted_df = materialize(
        df.withColumn("order", struct(*order_by))
        .repartitionByRange(*group_cols, "order")
        .sortWithinPartitions(*group_cols, "order")
        .withColumns(
            {"range": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
        .drop("order")
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    end_offsets = materialize(
        sorted_df.groupBy(*group_cols, "range").agg(
            running_count.alias("end"), F.max(index_col).alias("last")
        )
    )
    (max_group_size,) = end_offsets.agg(F.max("end")).first()
    row_index = col("end") - 1 - (col("last") - col(index_col))
    indexed_df = sorted_df.join(
        end_offsets.hint("shuffle_hash"), [*group_cols, "range"]
    ).withColumn(index_col, row_index)
    return indexed_df.select(*df.columns, index_col), max_group_size or 0
