"""Streaming counts by time and type, updated when late rows arrive."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_trunc, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stopline.functions.dates import period_start
from stopline.operators.cleaning import fill_missing
from stopline.operators.combining import union_sources, build_origin_aggregates
from stopline.operators.dashboard import DEFAULT_FILTERS
from stopline.schemas import DATE, INT, LONG, STRING, TIMESTAMP, build_schema
from stopline.session import temporary_setting
from stopline.sources.detector_store import STORE_READ_SCHEMA, normalize_store_records
from stopline.sources.files import Files
from stopline.sources.versioned import VersionedTable
from stopline.sources.workspace import cached
from stopline.streaming.live import (
    StreamingTable,
    read_parquet_stream,
    read_timed_feed_stream,
)

# A year of counts has roughly ten thousand keys. Tasks pre-aggregate before the shuffle, so a few
# state partitions are enough on any cluster, and more would only add files to every batch.
STATE_PARTITIONS = 4
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class StreamingCounts(StreamingTable):
    """A stateful count aggregation that upserts each batch's updated counts into a stored table."""

    KEY: StructType
    TOTALS: StructType

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        schema = build_schema(self.KEY, self.TOTALS, month=DATE)
        self._stored = VersionedTable(spark, f"{output_path}/counts", schema, "month")

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, which takes its state partition count from the session config."""
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS
        ):
            return super().start(**trigger)

    def read(self) -> DataFrame:
        """Return the counts over all batches processed so far."""
        return self._stored.read().drop("month")

    @abstractmethod
    def _counts(self) -> DataFrame:
        """Build the streaming aggregation. Its first key column must be a date or timestamp."""

    def _writer(self) -> DataStreamWriter:
        counts = self._counts().withColumn(
            "month", period_start(self.KEY.names[0], "month")
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, updates: DataFrame, _batch_number: int) -> None:
        """Upsert the updated counts. They overwrite stored values, so retries are idempotent."""
        with cached(updates):
            months = self._stored.partitions_of(updates)
            unchanged = self._stored.read(months).join(
                updates, self.KEY.names, "left_anti"
            )
            self._stored.replace(months, unchanged.unionByName(updates))


class HourlyCounts(StreamingCounts):
    """Count feed records per hour and type, along with how many arrived over 24 hours late."""

    KEY = build_schema(hour_start=TIMESTAMP, violation_type=STRING)
    TOTALS = build_schema(total=LONG, late_total=LONG)

    def __init__(self, spark: SparkSession, feed_inbox: str, output_path: str):
        super().__init__(spark, output_path)
        self._inbox = feed_inbox

    def _counts(self) -> DataFrame:
        is_late = col("received_at") > col("ts") + expr(LATENESS_THRESHOLD)
        return (
            read_timed_feed_stream(self.spark, self._inbox)
            .groupBy(date_trunc("hour", "ts").alias("hour_start"), "violation_type")
            .agg(count("*").alias("total"), count_if(is_late).alias("late_total"))
        )


class DashboardCounts(StreamingCounts):
    """Count both sources by date, type and severity. An idle source does not block the other."""

    KEY = build_schema(event_date=DATE, violation_type=STRING, severity=INT)
    TOTALS = build_schema(feed_total=LONG, detector_total=LONG)

    def __init__(
        self, spark: SparkSession, feed_inbox: str, store_path: str, output_path: str
    ):
        super().__init__(spark, output_path)
        self._inbox = feed_inbox
        self._store_path = store_path

    def _counts(self) -> DataFrame:
        # The file source needs an existing folder, even if the detector has not run yet.
        Files(self.spark, self._store_path).make_folder(self._store_path)
        store = normalize_store_records(
            read_parquet_stream(self.spark, self._store_path, STORE_READ_SCHEMA)
        )
        records = DEFAULT_FILTERS.of(
            union_sources(read_timed_feed_stream(self.spark, self._inbox), store)
        )
        # Spark prunes an idle source from a batch's plan. Filling nulls makes the key non-nullable
        # for both sources, so the state schema stays compatible after a restart.
        return (
            fill_missing(records)
            .groupBy(*self.KEY.names)
            .agg(*build_origin_aggregates())
        )
