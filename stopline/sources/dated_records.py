"""The cleaned table, stored as plain Parquet partitioned by event date and overwritten per partition."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stopline.schemas import (
    DATE,
    INT,
    LONG,
    POSITION,
    RECORD,
    STRING,
    TIMESTAMP,
    build_schema,
)
from stopline.sources.files import Files
from stopline.sources.parquet import (
    rebalance_by_partition,
    parallel_partition_writes,
    read_parquet,
)

# Lineage columns locate a row in the feed, distinguishing a replayed row from another with equal values.
LINEAGE_SCHEMA = build_schema(source_file=STRING, source_row=LONG, source_hash=INT)
DATED_RECORD_SCHEMA = build_schema(
    RECORD, POSITION, LINEAGE_SCHEMA, received_at=TIMESTAMP, event_date=DATE
)


class DatePartitionedTable:
    """A date-partitioned table at `path`, created if missing. Supports one writer at a time.

    Spark overwrites a partition by deleting its directory and then renaming the new one, so a crash
    in between would lose the partition. New data is therefore staged first. Opening the table
    completes any overwrite that was staged but not finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._files = Files(spark, path)
        self._saved = f"{path}/_replacements"
        if not all(
            name.startswith("event_date=") for name in self._files.names_in(path)
        ):
            raise FileExistsError(
                f"{path} holds other files, which folders by date would hide"
            )
        self._files.make_folder(path)
        for name in self._files.names_in(self._saved):
            staging_dir = f"{self._saved}/{name}"
            if self._files.names_in(staging_dir) == ["rows"]:
                self._swap_in(staging_dir)

    def read(self) -> DataFrame:
        """Read the table's current data files."""
        return read_parquet(self._spark, self._path, DATED_RECORD_SCHEMA)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions."""
        return not self._files.names_in(self._path)

    def replace_dates(
        self, df: DataFrame, along_with: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Overwrite the date partitions present in `df`, leaving all others untouched.

        `along_with` returns additional rows to write. It receives the staged copy of `df`, so `df`
        is computed only once.
        """
        with self._files.temporary_folder(
            self._saved, "dates", keep_on_failure=True
        ) as staging_dir:
            draft_path = f"{staging_dir}/draft"
            df.select(*DATED_RECORD_SCHEMA.names).write.parquet(draft_path)
            if along_with:
                extra_df = along_with(
                    read_parquet(self._spark, draft_path, DATED_RECORD_SCHEMA)
                )
                extra_df.select(*DATED_RECORD_SCHEMA.names).write.parquet(
                    draft_path, mode="append"
                )
            self._files.publish(draft_path, f"{staging_dir}/rows")
            self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: str) -> None:
        staged_df = rebalance_by_partition(
            read_parquet(self._spark, f"{staging_dir}/rows", DATED_RECORD_SCHEMA),
            "event_date",
        )
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        with parallel_partition_writes(staged_df):
            writer.parquet(self._path, mode="overwrite", partitionBy="event_date")
        self._files.write_bytes(f"{staging_dir}/done", b"")
