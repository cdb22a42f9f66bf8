"""Deterministic table previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

PREVIEW_ROWS = 5


def get_first_rows(
    df: DataFrame, sort_keys: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows ordered by `sort_keys`, then by all other columns for determinism."""
    return df.orderBy(*_sort_columns(df, sort_keys)).limit(num_rows)


def preview(
    df: DataFrame, sort_keys: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows, numbered by row_no, with the table's row_count and column_count."""
    sorted_rows = sort_array(collect_list(struct(*_sort_columns(df, sort_keys))))
    head_df = get_first_rows(df, sort_keys, num_rows).agg(sorted_rows.alias("rows"))
    return head_df.select(posexplode("rows").alias("offset", "row")).select(
        (col("offset") + 1).alias("row_no"),
        *[col("row")[name].alias(name) for name in df.columns],
        df.agg(count("*")).scalar().alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
    )


def _sort_columns(df: DataFrame, sort_keys: Sequence[str]) -> list[str]:
    return [*sort_keys, *[name for name in df.columns if name not in sort_keys]]
