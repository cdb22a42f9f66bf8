"""Helpers for processing images with NumPy, for steps that need the full pixel data."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.functions.pixels import is_valid_image
from stopline.session import temporary_setting
from stopline.vision.png import to_rgb

Rows = Iterator[dict]

# Images vary widely in size and expand when decoded, so batches are limited by byte size.
BATCH_BYTES = 2 << 20
ROW_BYTES = 1 << 10

# Spark partitions input by stored bytes and whole row groups, but processing cost scales with pixel
# count regardless of compression. Images therefore use small files, row groups and partitions.
PORTION_BYTES = 8 << 20
PORTIONED_FILES = {"maxRecordsPerFile": 2_000, "parquet.block.size": PORTION_BYTES}


def small_file_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit input partitions to a few images each to avoid straggler tasks."""
    return temporary_setting(spark, "spark.sql.files.maxPartitionBytes", PORTION_BYTES)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at BATCH_BYTES, since Python holds several copies of each."""
    return temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )


def map_rows(
    rows: DataFrame, func: Callable[[Rows], Rows], schema: StructType
) -> DataFrame:
    """Stream each partition through `func` in Arrow batches. Missing output keys become null.

    If `rows` contains images, compute the result inside `small_arrow_batches`.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += ROW_BYTES + sum(
                len(v) for v in result.values() if isinstance(v, bytes)
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def select_readable_rasters(pictures: DataFrame) -> DataFrame:
    """Filter to readable images and select image_id plus the columns that `to_rgb_array` needs."""
    return pictures.where(is_valid_image()).select(
        "image_id", "width", "height", "channels", "pixels"
    )


def to_rgb_array(image: dict) -> np.ndarray:
    """Return a writable height x width x 3 copy of a readable image's pixels."""
    shape = image["height"], image["width"], image["channels"]
    return to_rgb(np.frombuffer(image["pixels"], np.uint8).reshape(shape))
