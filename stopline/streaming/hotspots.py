"""Streaming detection of daily hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from stopline.functions.dates import period_start
from stopline.operators.counts import count_by
from stopline.operators.hotspots import filter_above_mean
from stopline.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from stopline.sources.versioned import VersionedTable
from stopline.streaming.live import (
    StreamingTable,
    micro_batch_id,
    read_timed_feed_stream,
)

KEY = build_schema(event_date=DATE, location=STRING, week=DATE)
COUNTS_SCHEMA = build_schema(KEY, total=LONG)
HOTSPOTS_SCHEMA = build_schema(COUNTS_SCHEMA, mean_total=DOUBLE)


class DailyHotspots(StreamingTable):
    """Maintain daily hotspots, removing locations that no longer exceed the daily mean."""

    def __init__(self, spark: SparkSession, feed_inbox: str, output_path: str):
        super().__init__(spark, output_path)
        self._inbox = feed_inbox
        self._counts = VersionedTable(
            spark, f"{output_path}/counts", COUNTS_SCHEMA, "week", regroup=False
        )
        self._hotspots = VersionedTable(
            spark, f"{output_path}/hotspots", HOTSPOTS_SCHEMA, "week"
        )

    def read(self) -> DataFrame:
        """Return the locations above the daily mean, with their total and that mean."""
        return self._hotspots.read().drop("week")

    def _writer(self) -> DataStreamWriter:
        day = to_date("ts").alias("event_date")
        week = period_start("ts", "week").alias("week")
        records = read_timed_feed_stream(self.spark, self._inbox).select(
            day, "location", week
        )
        return records.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Update counts, then hotspots. A retry skips any write that was already committed."""
        batch_id = micro_batch_id(batch_number)
        weeks = self._counts.partitions_of(batch_df)
        combined = self._counts.read(weeks).unionByName(
            batch_df.withColumn("total", lit(1))
        )
        self._counts.replace(weeks, count_by(combined, *KEY.names), batch_id)
        self._hotspots.replace(
            weeks, filter_above_mean(self._counts.read(weeks), ["event_date"]), batch_id
        )
