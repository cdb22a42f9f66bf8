"""A versioned Parquet table that supports batch and streaming writes with concurrent readers."""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from stopline.session import set_utc_timezone
from stopline.sources.files import NULL_PARTITION, Files
from stopline.sources.parquet import (
    empty_table,
    rebalance_by_partition,
    parallel_partition_writes,
)

log = logging.getLogger(__name__)

Partition = date | int | None
DATA_FOLDER = "data"
# Once a partition has this many folders in a tier, they are compacted into one in the next tier.
FOLDERS_PER_TIER = 8


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase monotonically for each name."""

    name: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table partitioned by one date or integer column, with a manifest of active folders.

    Spark's partition overwrite swaps folders one at a time, so a failure can leave a partial merge.
    Here each write creates new folders for the affected partitions and then commits the next
    manifest with a single rename. Commits are atomic for readers and leave other partitions' files
    untouched. The manifest also records the batch ID, which makes retries idempotent. Only one
    writer at a time is supported.

    Rows are rebalanced by partition before writing to avoid small files. Disable `regroup` to skip
    that shuffle when a write has many rows but touches only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        regroup: bool = True,
    ):
        self._spark = set_utc_timezone(spark)
        self._files = Files(spark, path)
        self._path = path
        self._data = f"{path}/{DATA_FOLDER}"
        self._versions = f"{path}/_versions"
        self._schema = schema
        self._partition = partition
        self._regroup = regroup

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to `partitions`."""
        writes = self._current().writes
        names = (
            writes
            if partitions is None
            else {self._folder(value) for value in partitions}
        )
        return self._read({name: writes.get(name, ()) for name in names})

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether `batch_id` has already been committed."""
        latest = self.latest_batch(batch_id.name)
        return latest is not None and latest >= batch_id.number

    def latest_batch(self, name: str) -> int | None:
        """Return the highest batch number committed under `name`, if any."""
        return self._current().batches.get(name)

    def partitions_of(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count of `df` per partition, collecting only one row for each."""
        return dict(df.groupBy(self._partition).count().collect())

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `df` to the table."""
        self.replace((), df, batch_id)

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        batch_id: BatchId | None = None,
    ) -> None:
        """Atomically drop the existing rows in `partitions` and append `df`.

        This is a no-op if `batch_id` has already been committed.
        """
        if batch_id is not None and self.has_applied(batch_id):
            return
        version = self._current()
        if version.number == 0 and set(self._files.names_in(self._path)) - {
            DATA_FOLDER
        }:
            raise FileExistsError(
                f"{self._path} holds other files, which a new table would hide"
            )
        for value in partitions:
            version.writes.pop(self._folder(value), None)
        if batch_id is not None:
            version.batches[batch_id.name] = batch_id.number
        self._publish(version, df, tier=0)

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the folders created by appends, applying `reduce_fn` to their rows.

        Compaction is size-tiered, so both rewrites per row and folders per partition grow
        logarithmically. `reduce_fn` must be correct on any subset of a partition.
        """
        for tier in count():
            version, to_compact = self._current(), {}
            for name, writes in version.writes.items():
                tier_writes = [
                    write for write in writes if write.startswith(f"write=t{tier}-")
                ]
                if len(tier_writes) >= FOLDERS_PER_TIER:
                    to_compact[name] = tier_writes
                    writes[:] = [write for write in writes if write not in tier_writes]
            if not to_compact:
                return
            self._publish(version, reduce_fn(self._read(to_compact)), tier + 1)

    def superseded_folders(self) -> list[str]:
        """List folders the current version does not reference. Do not call during a write.

        The table never deletes them, since a slow reader may still be on an earlier version.
        """
        writes = self._current().writes
        return [
            f"{self._data}/{write}/{name}"
            for write in self._files.names_in(self._data)
            for name in self._files.names_in(f"{self._data}/{write}")
            if write not in writes.get(name, ())
        ]

    def _read(self, writes: Mapping[str, Collection[str]]) -> DataFrame:
        folders = [
            f"{self._data}/{write}/{name}" for name in writes for write in writes[name]
        ]
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._data)
        return reader.parquet(*sorted(folders)).select(*self._schema.names)

    def _publish(self, version: _Version, df: DataFrame, tier: int) -> None:
        """Write `df` and commit the next version, adding the new folders to those in `version`."""
        write_folder = f"write=t{tier}-{uuid.uuid4().hex}"
        df = df.select(*self._schema.names)
        if self._regroup:
            df = rebalance_by_partition(df, self._partition)
        with parallel_partition_writes(df):
            df.write.partitionBy(self._partition).parquet(
                f"{self._data}/{write_folder}"
            )
        for name in self._files.names_in(f"{self._data}/{write_folder}"):
            version.writes.setdefault(name, []).append(write_folder)
        version.number += 1
        manifest_path = self._version_file(version.number)
        self._files.publish_bytes(manifest_path, json.dumps(asdict(version)).encode())
        log.info("published %s", manifest_path)

    def _current(self) -> _Version:
        number = self._files.last_number(self._version_file)
        if number == 0:
            return _Version()
        return _Version(
            **json.loads(self._files.read_bytes(self._version_file(number)))
        )

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:010d}.json"

    def _folder(self, value: Partition) -> str:
        return f"{self._partition}={_format_partition_value(value)}"


def in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    """Return a predicate matching rows whose partition column is in `partitions`.

    Values are compared as strings because a date before the year 1000 can't be passed as a literal.
    """
    partition_value = coalesce(col(column).cast("string"), lit(NULL_PARTITION))
    return partition_value.isin(
        [_format_partition_value(value) for value in partitions]
    )


def _format_partition_value(value: Partition) -> str:
    return NULL_PARTITION if value is None else str(value)
