"""Split the raw feed into batches that a target table has not yet ingested.

New data is tracked by file, never by timestamp: a file may land after the rest of its delivery, or
long after later deliveries. New files are grouped into lots. Each lot's manifest is committed before
any of its rows are applied, so a restart replays exactly the same batches.
"""

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_millis

from stopline.functions.dates import period_start
from stopline.schemas import LONG, RAW_VIOLATIONS, STRING, build_schema
from stopline.sources.files import FILES_PER_BATCH, Files
from stopline.sources.parquet import empty_table, read_files
from stopline.sources.versioned import BatchId
from stopline.sources.workspace import scratch_folder

MONTH = "received_month"
FEED_FILE = build_schema(uri=STRING, size=LONG, changed_ms=LONG)


class IngestedFileLog:
    """A log of the feed files ingested into the table at `table_path`, stored alongside its data."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._files = Files(spark, table_path)
        self._folder = f"{table_path}/_intake"

    def pending_months(
        self, raw_path: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Iterator[tuple[BatchId, DataFrame]]:
        """Yield rows from new files under `raw_path`, one batch per lot and month, oldest first.

        `transform` is applied to a whole lot and must preserve the received_month column. A lot is
        marked done once the caller iterates past its last batch. Its files are never read again,
        so they may be deleted; a file modified after ingestion raises an error.
        """
        lot_id = self._files.last_number(self._done_marker) + 1
        while self._files.exists(self._list_file(lot_id)) or self._open_lot(
            lot_id, raw_path
        ):
            manifest_lines = self._files.read_bytes(
                self._list_file(lot_id)
            ).splitlines()
            uris = [json.loads(line)["uri"] for line in manifest_lines]
            raw_df = read_files(self._spark, uris, RAW_VIOLATIONS)
            transformed_df = transform(
                raw_df.withColumn(MONTH, period_start("received_at", "month"))
            )
            with scratch_folder(self._spark, "pending") as scratch_dir:
                transformed_df.write.parquet(scratch_dir, "append", MONTH)
                reader = self._spark.read.schema(transformed_df.drop(MONTH).schema)
                for name in Files(self._spark, scratch_dir).names_in(scratch_dir):
                    yield BatchId(name.partition("=")[2], lot_id), reader.parquet(
                        f"{scratch_dir}/{name}"
                    )
            self._files.write_bytes(self._done_marker(lot_id), b"")
            lot_id += 1

    def _open_lot(self, lot_id: int, raw_path: str) -> bool:
        """Write a manifest of the oldest files not in an earlier lot. Return False if there are none."""
        source_files_df = self._spark.read.load(
            raw_path, "binaryFile", recursiveFileLookup=True
        ).select("_metadata.file_path", "length", unix_millis("modificationTime"))
        ingested_df = empty_table(self._spark, FEED_FILE)
        if lot_id > 1:
            ingested_df = self._spark.read.json(f"{self._folder}/lots", FEED_FILE)
        new_files = (
            source_files_df.toDF(*FEED_FILE.names)
            .join(ingested_df.select("uri", struct("*").alias("taken")), "uri", "left")
            .filter(~struct(*FEED_FILE.names).eqNullSafe(col("taken")))
            .orderBy("changed_ms", "uri")
            .take(FILES_PER_BATCH)
        )
        if changed := [file.uri for file in new_files if file.taken]:
            raise ValueError(
                f"{changed[0]} has changed since it was taken in; use a new name"
            )
        if new_files:
            manifest_lines = (
                json.dumps(dict(zip(FEED_FILE.names, file))) for file in new_files
            )
            self._files.publish_bytes(
                self._list_file(lot_id), "\n".join(manifest_lines).encode()
            )
        return bool(new_files)

    def _list_file(self, lot_id: int) -> str:
        return f"{self._folder}/lots/lot-{lot_id}.json"

    def _done_marker(self, lot_id: int) -> str:
        return f"{self._folder}/done/lot-{lot_id}"
