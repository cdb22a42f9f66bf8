"""Helpers for reading and writing plain Parquet tables."""

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stopline.session import temporary_setting, set_utc_timezone

GLOB_CHAR_PATTERN = re.compile(r"[\\*?{}\[\]]")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory using `schema`, or its stored schema if none is given."""
    reader = set_utc_timezone(spark).read
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select(*schema.names)


def read_files(
    spark: SparkSession, uris: Iterable[str], schema: StructType
) -> DataFrame:
    """The rows of the files that `inputFiles` or _metadata.file_path names."""
    paths = [literal_path(unquote(uri)) for uri in uris]
    if not paths:
        return empty_table(spark, schema)
    return (
        set_utc_timezone(spark)
        .read.schema(schema)
        .parquet(*paths, recursiveFileLookup=True)
    )


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def filter_to_key_range(
    stored_df: DataFrame, batch_df: DataFrame, key_col: str
) -> DataFrame:
    """Filter `stored_df` to rows whose `key_col` is within the min/max range of `batch_df`.

    When keys increase over time, Parquet statistics let the scan skip most historical data.
    """
    min_key, max_key = batch_df.agg(F.min(key_col), F.max(key_col)).first()
    return stored_df.filter(col(key_col).between(lit(min_key), lit(max_key)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def overwrite(
    rows: DataFrame,
    path: str,
    partition: str | None = None,
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite the table at `path`, optionally partitioned by `partition`, and read it back."""
    writer = rows.write.options(partitionOverwriteMode="static", **(options or {}))
    writer.parquet(path, mode="overwrite", partitionBy=partition)
    return read_parquet(rows.sparkSession, path, rows.schema)


def overwrite_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each table at `output_dir`/name concurrently, as no single write saturates a cluster."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(overwrite),
                df,
                f"{output_dir}/{name}",
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def rebalance_by_partition(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files; large partitions span several tasks."""
    return rows.hint("rebalance", partition)


def parallel_partition_writes(rows: DataFrame) -> AbstractContextManager[None]:
    """Limit AQE coalescing so a small rebalanced write uses all cores, as opening files dominates its cost."""
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return temporary_setting(rows.sparkSession, config_key, "32k")
