"""Streaming alerts for bursts of violations at a single location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from stopline.functions.dates import period_start
from stopline.operators.bursts import (
    GAP_SECONDS,
    filter_bursts,
    merge_sessions,
    build_partial_sessions,
)
from stopline.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from stopline.sources.versioned import VersionedTable
from stopline.streaming.live import (
    StreamingTable,
    micro_batch_id,
    read_timed_feed_stream,
)

RUNS_SCHEMA = build_schema(
    location=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    total=LONG,
    severe_total=LONG,
    week=DATE,
)


class BurstAlerts(StreamingTable):
    """Maintain one alert per burst, replacing it when late records extend or merge sessions.

    All sessions are stored, since a short one may still grow into a burst. A session is partitioned
    by its week if only records from that week can affect it; otherwise it goes to the null
    partition. A batch therefore reads only its own weeks and the small null partition.
    """

    def __init__(self, spark: SparkSession, feed_inbox: str, output_path: str):
        super().__init__(spark, output_path)
        self._inbox = feed_inbox
        self._runs = VersionedTable(
            spark, f"{output_path}/runs", RUNS_SCHEMA, "week", regroup=False
        )
        self._alerts = VersionedTable(
            spark, f"{output_path}/alerts", RUNS_SCHEMA, "week"
        )

    def read(self) -> DataFrame:
        """Return each alert's location, first_ts, last_ts, total and severe_total."""
        return self._alerts.read().drop("week")

    def _writer(self) -> DataStreamWriter:
        records = read_timed_feed_stream(self.spark, self._inbox).select(
            "location", "ts", "severity"
        )
        return records.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Update sessions, then alerts. A retry skips any write that was already committed."""
        batch_id = micro_batch_id(batch_number)
        batch_weeks = batch_df.select(period_start("ts", "week").alias("week"))
        weeks = [None, *self._runs.partitions_of(batch_weeks)]
        sessions = merge_sessions(
            self._runs.read(weeks)
            .drop("week")
            .unionByName(build_partial_sessions(batch_df))
        )
        self._runs.replace(weeks, _with_week_partition(sessions), batch_id)
        self._alerts.replace(weeks, filter_bursts(self._runs.read(weeks)), batch_id)


def _with_week_partition(sessions: DataFrame) -> DataFrame:
    gap = expr(f"INTERVAL {GAP_SECONDS} SECONDS")
    first_week = period_start(col("first_ts") - gap, "week")
    last_week = period_start(col("last_ts") + gap, "week")
    return sessions.withColumn("week", when(first_week == last_week, first_week))
