"""Queries that load a table incrementally in batches and return its final state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import incremental
from stopline.plans.inputs import (
    CLEANED_COLUMNS_SQL,
    FEED_SQL,
    RAW_TABLE,
    TIMED_FEED_SQL,
    VALID_TYPE_SQL,
    table_path,
)
from stopline.sources.workspace import new_scratch_path

BACKFILL_FROM = date(2025, 3, 25)


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly batches into daily counts by location and violation type."""
    counts_path = new_scratch_path(spark, "daily-counts")
    return incremental.merge_daily_counts(
        spark, table_path(data_dir, RAW_TABLE), counts_path
    )


MERGE_DAILY_COUNTS_SQL = f"""
SELECT event_date, location, violation_type, count(*) AS total, max(received_at) AS last_received_at
FROM {TIMED_FEED_SQL} GROUP BY ALL"""


def upsert_corrected_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches and return the latest record for each violation ID."""
    output_dir = new_scratch_path(spark, "current-records")
    return incremental.upsert_records(
        spark,
        table_path(data_dir, RAW_TABLE),
        f"{output_dir}/records",
        f"{output_dir}/quarantine",
    )


UPSERT_CORRECTED_VIOLATIONS_SQL = f"""
SELECT {CLEANED_COLUMNS_SQL}, received_at
FROM (FROM raw_violations WHERE violation_id IS NOT NULL
      QUALIFY 1 = row_number() OVER (
          PARTITION BY violation_id
          ORDER BY received_at DESC, severity DESC NULLS LAST, violation_type DESC NULLS LAST,
                   vehicle_type DESC NULLS LAST, ts_text DESC NULLS LAST, location DESC NULLS LAST))
WHERE {VALID_TYPE_SQL}"""


def backfill_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per event date before and after backfilling late-arriving records."""
    paths = table_path(data_dir, RAW_TABLE), new_scratch_path(spark, "cleaned")
    incremental.backfill_dates(spark, *paths, received_before=BACKFILL_FROM)
    return incremental.backfill_dates(spark, *paths, received_from=BACKFILL_FROM)


BACKFILL_LATE_DATES_SQL = f"""
SELECT ts::DATE AS event_date,
       count(*) FILTER (received_at < TIMESTAMP '{BACKFILL_FROM}') AS rows_before,
       count(*) AS rows_after, rows_after > rows_before AS rewritten
FROM {FEED_SQL} GROUP BY 1"""
