"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stopline.operators.cleaning import (
    clean,
    drop_null_timestamps,
    prevent_timestamp_reparsing,
)
from stopline.schemas import RAW_VIOLATIONS
from stopline.session import set_utc_timezone
from stopline.sources.files import FILES_PER_BATCH
from stopline.sources.versioned import BatchId


class StreamingTable(ABC):
    """A stored table maintained by a streaming query.

    The data and the checkpoint both live under `output_path` and must be kept together. A job
    restarted on the same path resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = set_utc_timezone(spark)
        self.output_path = output_path

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given Spark trigger options, such as availableNow=True."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.output_path}/_checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""


def micro_batch_id(batch_number: int) -> BatchId:
    """Return a micro-batch's ID. On restart, Spark retries the last batch with the same number."""
    return BatchId("stream", batch_number)


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Stream rows from the Parquet files that land under `inbox`."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(inbox, recursiveFileLookup=True)


def read_timed_feed_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream cleaned feed records that have a non-null timestamp."""
    return drop_null_timestamps(
        prevent_timestamp_reparsing(
            clean(read_parquet_stream(spark, inbox, RAW_VIOLATIONS))
        )
    )
