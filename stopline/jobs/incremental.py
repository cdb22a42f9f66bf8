"""Incremental table updates from the feed, including late-arriving and corrected rows.

A merge reads only new feed files and writes only the affected partitions. Each batch is committed
together with its batch id, so a restarted job resumes from the first uncommitted batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, to_date, zeroifnull

from stopline.operators.cleaning import (
    clean,
    drop_null_timestamps,
    prevent_timestamp_reparsing,
)
from stopline.operators.hints import sort_prefix_hash
from stopline.schemas import (
    DATE,
    LONG,
    RAW_VIOLATIONS,
    RECORD,
    STRING,
    TEXT_RECORD,
    TIMESTAMP,
    build_schema,
)
from stopline.sources.dated_records import LINEAGE_SCHEMA, DatePartitionedTable
from stopline.sources.deliveries import MONTH, IngestedFileLog
from stopline.sources.parquet import read_parquet
from stopline.sources.versioned import BatchId, VersionedTable, in_partitions
from stopline.sources.workspace import materialize, scratch_tables

DAILY_KEY = build_schema(event_date=DATE, location=STRING, violation_type=STRING)
DAILY_COUNTS = build_schema(DAILY_KEY, total=LONG, last_received_at=TIMESTAMP)

ID_BUCKETS = 16
VERSIONS = build_schema(TEXT_RECORD, received_at=TIMESTAMP, bucket=LONG)
# A record's latest version is the maximum by these columns, compared in order with nulls lowest.
PRECEDENCE = (
    "received_at",
    "severity",
    "violation_type",
    "vehicle_type",
    "ts_text",
    "location",
)


class DailyCounts:
    """Counts and latest received_at of timestamped records per event_date, location and type."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, DAILY_COUNTS, "event_date")

    def read(self) -> DataFrame:
        """Return the cumulative counts over all merged batches."""
        return self.table.read()

    @staticmethod
    def count(raw_df: DataFrame, *keys: str) -> DataFrame:
        """Clean `raw_df` and count its timestamped records, grouped by `keys` and the daily key."""
        records = drop_null_timestamps(prevent_timestamp_reparsing(clean(raw_df)))
        return (
            records.withColumn("event_date", to_date("ts"))
            .groupBy(*keys, *DAILY_KEY.names)
            .agg(
                F.count("*").alias("total"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def merge(self, counts: DataFrame, batch: BatchId) -> None:
        """Add a batch's counts to existing keys and insert new keys; skip it if already applied."""
        if self.table.has_applied(batch):
            return
        dates = self.table.partitions_of(counts)
        combined_df = self.table.read(dates).unionByName(counts)
        merged_df = combined_df.groupBy(*DAILY_KEY.names).agg(
            F.sum("total").alias("total"),
            F.max("last_received_at").alias("last_received_at"),
        )
        self.table.replace(dates, merged_df, batch)


class CurrentRecords:
    """Merge-on-read table holding the latest version of every violation id.

    Each batch appends its latest version per id to hash buckets, without reading existing data.
    Versions are deduplicated across batches on read and whenever a bucket is compacted.

    A version with an invalid violation type deletes its record. It is retained as a tombstone, so
    that a redelivered older version can't restore the record.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        self.table = VersionedTable(spark, path, VERSIONS, "bucket")
        self._quarantine_path = quarantine_path

    def read(self) -> DataFrame:
        """Return the latest cleaned records, excluding deleted ones."""
        return clean(_select_latest_versions(self.table.read())).select(
            *RECORD.names, "received_at"
        )

    def upsert(self, raw_df: DataFrame, batch: BatchId) -> None:
        """Apply a batch's inserts, updates and deletes, and quarantine rows with a null id."""
        if self.table.has_applied(batch):
            return
        has_id = col("violation_id").isNotNull()
        batch_quarantine_path = (
            f"{self._quarantine_path}/batch={batch.name}.{batch.number}"
        )
        raw_df.filter(~has_id).write.parquet(batch_quarantine_path, mode="overwrite")
        self.table.append(_select_latest_versions(raw_df.filter(has_id)), batch)
        self.table.compact(_select_latest_versions)


def merge_daily_counts(
    spark: SparkSession, raw_path: str, counts_path: str
) -> DataFrame:
    """Merge unprocessed feed files into the daily counts table, one month per batch."""
    counts = DailyCounts(spark, counts_path)
    file_log = IngestedFileLog(spark, counts_path)
    for batch, batch_df in file_log.pending_months(
        raw_path, lambda df: counts.count(df, MONTH)
    ):
        counts.merge(batch_df, batch)
    return counts.read()


def upsert_records(
    spark: SparkSession, raw_path: str, records_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert unprocessed feed files into the current records table, one month per batch."""
    records = CurrentRecords(spark, records_path, quarantine_path)
    batches = IngestedFileLog(spark, records_path).pending_months(
        raw_path, lambda df: df.select("violation_id", *PRECEDENCE, MONTH)
    )
    for batch, batch_df in batches:
        records.upsert(batch_df, batch)
    return records.read()


def backfill_dates(
    spark: SparkSession,
    raw_path: str,
    cleaned_path: str,
    received_from: date | None = None,
    received_before: date | None = None,
) -> DataFrame:
    """Backfill a received_at range into a date-partitioned cleaned table; return counts per date.

    Only partitions that gain rows are rewritten, and existing rows are never dropped. A row is
    identified by its source file, row index and content hash, so `raw_path` may hold the whole
    feed or only the new files, and repeated or overlapping ranges don't create duplicates.
    """
    table = DatePartitionedTable(spark, cleaned_path)
    lineage_columns = {
        "source_file": col("_metadata.file_path"),
        "source_row": col("_metadata.row_index"),
        "source_hash": F.hash(*RAW_VIOLATIONS.names),
    }
    raw_df = read_parquet(spark, raw_path, RAW_VIOLATIONS).withColumns(lineage_columns)
    raw_df = raw_df.filter(_is_received_between(received_from, received_before))
    incoming_df = prevent_timestamp_reparsing(clean(raw_df)).withColumn(
        "event_date", to_date("ts")
    )

    existing_df = table.read()
    counts_before = materialize(
        existing_df.groupBy("event_date").agg(F.count("*").alias("rows_before"))
    )
    if table.is_empty():
        table.replace_dates(incoming_df)
        updated_df = table.read()
    else:
        with scratch_tables(spark, "backfill") as write_staging:
            incoming_df = write_staging(incoming_df)
            date_filter = _build_event_date_filter(incoming_df)
            new_df = incoming_df.join(
                existing_df.filter(date_filter), LINEAGE_SCHEMA.names, "left_anti"
            )
            table.replace_dates(
                new_df,
                along_with=lambda staged_df: existing_df.filter(
                    _build_event_date_filter(staged_df)
                ),
            )
        updated_df = table.read().filter(date_filter)
    counts_after = updated_df.groupBy("event_date").agg(
        F.count("*").alias("rows_after")
    )
    return materialize(
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            zeroifnull(F.max("rows_before")).alias("rows_before"),
            coalesce(F.max("rows_after"), F.max("rows_before")).alias("rows_after"),
        )
        .withColumn("rewritten", col("rows_after") > col("rows_before"))
    )


def _build_event_date_filter(rows: DataFrame) -> Column:
    dates = [day for (day,) in rows.select("event_date").distinct().collect()]
    return in_partitions("event_date", dates)


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    grouped_by_id = versions.groupBy(sort_prefix_hash("violation_id"), "violation_id")
    return grouped_by_id.agg(F.max(struct(*PRECEDENCE)).alias("winner")).select(
        "violation_id", "winner.*", pmod("sort_lead", lit(ID_BUCKETS)).alias("bucket")
    )


def _is_received_between(first: date | None, end: date | None) -> Column:
    received_at = col("received_at")
    return (received_at >= first if first else lit(True)) & (
        received_at < end if end else lit(True)
    )
