"""Burst detection by gap-based sessionization of each location's violations.

A session is summarized by location, first_ts, last_ts, total and severe_total. New records can only
extend or merge sessions, so summaries can be merged incrementally without retaining the records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from stopline.functions.numbers import floor_div
from stopline.functions.timestamps import MICROS_PER_SECOND
from stopline.operators.cleaning import drop_null_timestamps
from stopline.operators.hints import sort_prefix_hash

GAP_SECONDS = 600
MIN_BURST_RECORDS = 10
SEVERE_LEVELS = (4, 5)


def build_partial_sessions(
    records: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate records into one partial session per location and time slot of `gap_seconds`.

    No gap within a slot can end a session. Output per location is bounded by the number of slots,
    regardless of its record count.
    """
    slot = floor_div(unix_micros("ts"), gap_seconds * MICROS_PER_SECOND).alias("slot")
    valid_df = drop_null_timestamps(records).filter(col("location").isNotNull())
    partial_sessions = valid_df.groupBy("location", slot).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("total"),
        count_if(col("severity").isin(*SEVERE_LEVELS)).alias("severe_total"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge a location's partial or full sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("sort_lead", "location").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_ts") - unix_micros(previous_end)
    merged_df = (
        sessions.select("*", sort_prefix_hash("location"))
        .withColumn("after_pause", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy("sort_lead", "location", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("total").alias("total"),
            F.sum("severe_total").alias("severe_total"),
        )
    )
    return merged_df.drop("sort_lead", "run")


def filter_bursts(
    sessions: DataFrame, min_records: int = MIN_BURST_RECORDS
) -> DataFrame:
    """Keep the sessions with enough records to trigger an alert."""
    return sessions.filter(col("total") >= min_records)
