"""Exactly-once streaming ingestion of raw input into cleaned records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from stopline.functions.timestamps import parse_feed_time
from stopline.operators.cleaning import clean, filter_valid_types
from stopline.operators.hints import with_join_hint
from stopline.schemas import BINARY, LONG, RECORD, STRING, TEXT_RECORD, build_schema
from stopline.sources.csv_drops import read_csv_stream
from stopline.sources.parquet import read_parquet
from stopline.sources.versioned import VersionedTable
from stopline.sources.workspace import cached
from stopline.streaming.live import StreamingTable, micro_batch_id, read_parquet_stream

FILE_RECORD_SCHEMA = build_schema(build_schema(file_name=STRING), RECORD)
# Duplicates are identified by their raw values, so rows are stored before cleaning.
SEEN_ROWS_SCHEMA = build_schema(TEXT_RECORD, digest=BINARY, shelf=LONG)
# The partition key `shelf` is the epoch day, or a hash bucket above that range if ts is unknown.
FIRST_UNTIMED_SHELF = 10_000_000
UNTIMED_SHELVES = 32


class CsvIngestStream(StreamingTable):
    """Clean CSV files as they land in a folder and append each to a Parquet table exactly once."""

    def __init__(self, spark: SparkSession, csv_inbox: str, output_path: str):
        super().__init__(spark, output_path)
        self._inbox = csv_inbox
        self._records = f"{output_path}/records"

    def read(self) -> DataFrame:
        """Return the cleaned records with their source file names."""
        return read_parquet(self.spark, self._records, FILE_RECORD_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        records = clean(read_csv_stream(self.spark, self._inbox))
        return records.writeStream.format("parquet").option("path", self._records)


class FeedDeduplicator(StreamingTable):
    """Deduplicate feed records, regardless of how often or how late they are redelivered.

    Duplicates match on the ID and all five other raw values. Rows are partitioned by day, or by a
    hash of the ID if they have no timestamp. A batch therefore scans only the partitions of its own
    rows for duplicates, and reads only a digest of the six values.
    """

    def __init__(self, spark: SparkSession, feed_inbox: str, output_path: str):
        super().__init__(spark, output_path)
        self._inbox = feed_inbox
        self._passed = VersionedTable(
            spark, f"{output_path}/records", SEEN_ROWS_SCHEMA, "shelf"
        )

    def read(self) -> DataFrame:
        """Return the cleaned records. Corrections and rows without an ID are never duplicates."""
        return clean(self._passed.read()).select(*RECORD.names)

    def _writer(self) -> DataStreamWriter:
        df = filter_valid_types(
            read_parquet_stream(self.spark, self._inbox, TEXT_RECORD)
        )
        epoch_day = unix_date(to_date(parse_feed_time(col("ts_text"))))
        hash_bucket = FIRST_UNTIMED_SHELF + pmod(
            xxhash64("violation_id"), lit(UNTIMED_SHELVES)
        )
        digest = unhex(sha2(to_json(struct(*TEXT_RECORD.names)), 256))
        dedup_columns = {
            "digest": when(col("violation_id").isNotNull(), digest),
            "shelf": coalesce(epoch_day, hash_bucket),
        }
        return df.withColumns(dedup_columns).writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        with cached(batch_df):
            partition_counts = self._passed.partitions_of(batch_df)
            row_count = sum(partition_counts.values())
            has_id = col("digest").isNotNull()
            incoming = batch_df.filter(has_id)
            stored = self._passed.read(partition_counts).select("digest")
            seen = stored.join(
                with_join_hint(incoming.select("digest"), row_count),
                "digest",
                "left_semi",
            )
            new_rows = incoming.join(
                with_join_hint(seen, row_count), "digest", "left_anti"
            ).distinct()
            self._passed.append(
                new_rows.unionByName(batch_df.filter(~has_id)),
                micro_batch_id(batch_number),
            )
        self._passed.compact()
