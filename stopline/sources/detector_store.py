"""The detector store: a directory tree of Parquet files written through atomic appends.

Two hidden tables sit alongside the data files. The ledger indexes the key of every stored finding.
The compacted table merges earlier files into a few large ones, which `read_store` reads instead.
Superseded files are left in place so that in-flight readers can still access them.
"""

import json
import re
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from stopline.functions.dates import period_start
from stopline.functions.timestamps import format_iso_time, parse_iso_time
from stopline.operators.hints import with_join_hint
from stopline.schemas import (
    DATE,
    DETECTED_VIOLATIONS,
    FINDING_KEY,
    LONG,
    STRING,
    build_schema,
)
from stopline.session import set_utc_timezone
from stopline.sources.files import Files, unique_path
from stopline.sources.parquet import (
    empty_table,
    literal_path,
    read_parquet,
    filter_to_key_range,
)
from stopline.sources.tables import with_image_block
from stopline.sources.versioned import BatchId, VersionedTable
from stopline.sources.workspace import materialize

APPEND_NAME_PATTERN = re.compile(r"append-(\d+)")
# Each append writes its finding keys to this subpath. The underscore hides them from Parquet readers.
LEDGER_KEYS_PATH = "_ledger/keys"
# Images from different sources may share an ID. Camera images have a null source.
LEDGER_KEY_SCHEMA = build_schema(FINDING_KEY, source=STRING)
# Some batches use the CSV header's name, Timestamp, for the ts_text column.
STORE_READ_SCHEMA = build_schema(DETECTED_VIOLATIONS, Timestamp=STRING)
ROWS_PER_FILE = 2_000_000


def read_store(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read all records under `path`, or return an empty DataFrame if the detector has never run.

    The six record columns are resolved by name, so batches may have missing, extra or reordered
    columns. Only a missing path is tolerated; other errors fail the job.
    `with_file` adds a store_file column with each record's input file.
    """
    if not Files(spark, path).exists(path):
        dfs = [empty_table(spark, STORE_READ_SCHEMA)]
    else:
        dfs = _StoreLayout(spark, path).parts()
    if with_file:
        dfs = [df.withColumn("store_file", input_file_name()) for df in dfs]
    first_df, *other_dfs = dfs
    return normalize_store_records(
        first_df.unionByName(*other_dfs, allowMissingColumns=True)
        if other_dfs
        else first_df
    )


def normalize_store_records(stored_df: DataFrame) -> DataFrame:
    """Normalize rows read with STORE_READ_SCHEMA to the six record columns."""
    return stored_df.withColumn("ts_text", coalesce("ts_text", "Timestamp")).drop(
        "Timestamp"
    )


def append_findings(findings_df: DataFrame, path: str) -> int:
    """Append findings that are not already stored and return the number added.

    Deduplication uses the ledger because records have no unique key: short IDs collide, and two
    findings may match on all six columns. If present, the `source` column is part of the key.
    """
    store = _StoreLayout(findings_df.sparkSession, path)
    store.files.make_folder(path)
    if "source" not in findings_df.columns:
        findings_df = findings_df.withColumn("source", lit(None).cast("string"))
    new_df = materialize(with_image_block(findings_df))
    if store.update_ledger():
        existing_keys_df = filter_to_key_range(
            store.ledger.read(store.ledger.partitions_of(new_df)), new_df, "image_id"
        )
        join_condition = [
            new_df[name].eqNullSafe(existing_keys_df[name])
            for name in LEDGER_KEY_SCHEMA.names
        ]
        new_df = materialize(new_df.join(existing_keys_df, join_condition, "left_anti"))
    added_count = new_df.count()
    if added_count:
        store.append(
            new_df.withColumn("ts_text", format_iso_time(col("ts"))),
            new_df.to(LEDGER_KEY_SCHEMA),
        )
    return added_count


def append_records(records_df: DataFrame, path: str) -> None:
    """Atomically append preformatted records without deduplicating them."""
    _StoreLayout(records_df.sparkSession, path).append(records_df)


class Compaction:
    """A compaction of the store's current files; later appends are left untouched.

    One compaction and one appender may run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = _StoreLayout(spark, path)
        self._plan()

    def run(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the small files into their month partitions and commit the result atomically."""
        if self._follows != self._store.compaction_number():
            self._plan()
        if not self._paths:
            return
        table = self._store.compacted
        month = period_start(parse_iso_time(col("ts_text")), "month")
        uncompacted_df = normalize_store_records(
            self._store.read(self._paths)
        ).withColumn("month", month)
        months = table.partitions_of(uncompacted_df)
        merged_df = table.read(months).unionByName(uncompacted_df)
        file_counts_df = merged_df.groupBy(col("month").alias("of_month")).agg(
            ceil(count("*") / rows_per_file).alias("files")
        )
        merged_df = merged_df.join(
            with_join_hint(file_counts_df, len(months)), expr("month <=> of_month")
        )
        repartitioned_df = merged_df.repartition(
            "month", pmod(xxhash64(*DETECTED_VIOLATIONS.names), "files")
        )
        table.replace(months, repartitioned_df, self._store.announce(self._replaced))

    def _plan(self) -> None:
        """Select files to compact. Any later compaction may include them and invalidates the plan."""
        self._follows = self._store.compaction_number()
        self._paths, self._replaced = self._store.small_files(self._follows)


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List paths `read_store` no longer reads. A retention job may delete them once readers finish."""
    store = _StoreLayout(spark, path)
    manifest = store.replaced_by(store.compaction_number())
    last_superseded = min(manifest.appends, store.ledger.latest_batch("append") or 0)
    append_names = [
        name
        for name in store.files.names_in(path)
        if 0 < _parse_append_number(name) <= last_superseded
    ]
    superseded_paths = [
        f"{path}/{name}" for name in (*append_names, *manifest.other_files)
    ]
    return superseded_paths + store.compacted.superseded_folders()


@dataclass(frozen=True)
class _CompactionManifest:
    """The inputs the compacted table supersedes: the first N appends and externally written files."""

    appends: int = 0
    other_files: list[str] = field(default_factory=list)


class _StoreLayout:
    """The directory layout of a store and its low-level read and write operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = set_utc_timezone(spark)
        self.path = path
        self.files = Files(spark, path)
        ledger_schema = build_schema(LEDGER_KEY_SCHEMA, image_block=LONG)
        self.ledger = VersionedTable(
            spark, f"{path}/_ledger", ledger_schema, "image_block"
        )
        compacted_schema = build_schema(DETECTED_VIOLATIONS, month=DATE)
        self.compacted = VersionedTable(
            spark, f"{path}/_compacted", compacted_schema, "month", False
        )

    def append(self, records_df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Write to a hidden staging directory, then rename it, so a failure leaves the store unchanged."""
        staging_path = unique_path(self.path, "_staging")
        records_df.to(DETECTED_VIOLATIONS).write.parquet(staging_path)
        if keys_df is not None:
            keys_df.write.parquet(f"{staging_path}/{LEDGER_KEYS_PATH}")
        self.files.publish(
            staging_path, self._append_folder(self._unlisted_appends().stop)
        )

    def update_ledger(self) -> bool:
        """Add keys from unindexed appends to the ledger. Return False if nothing was ever appended."""
        pending_appends = self._unlisted_appends()
        for append_number in pending_appends:
            keys_path = f"{self._append_folder(append_number)}/{LEDGER_KEYS_PATH}"
            keys_df = empty_table(self.spark, LEDGER_KEY_SCHEMA)
            if self.files.exists(keys_path):
                keys_df = read_parquet(self.spark, keys_path, LEDGER_KEY_SCHEMA)
            self.ledger.append(
                with_image_block(keys_df), BatchId("append", append_number)
            )
            self.ledger.compact()
        return pending_appends.stop > 1

    def parts(self) -> list[DataFrame]:
        """Return DataFrames that together hold each record exactly once, even during a compaction commit."""
        while compaction_number := self.compaction_number():
            compacted_df = self.compacted.read().drop("month")
            if compaction_number == self.compaction_number():
                return [self.read(self.small_files(compaction_number)[0]), compacted_df]
        return [self.read([self.path])]

    def read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, STORE_READ_SCHEMA)
        reader = self.spark.read.schema(STORE_READ_SCHEMA)
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)

    def small_files(
        self, compaction_number: int
    ) -> tuple[list[str], _CompactionManifest]:
        """Return the paths not covered by the given compaction, and a manifest that also covers them."""
        previous_manifest = self.replaced_by(compaction_number)
        append_numbers = {
            name: _parse_append_number(name) for name in self.files.names_in(self.path)
        }
        external_df = self.read(
            [
                f"{self.path}/{name}"
                for name in append_numbers
                if not append_numbers[name]
            ]
        )
        root = _uri_to_path(self.files.qualified(self.path)) + "/"
        external_files = [
            _uri_to_path(uri).removeprefix(root) for uri in external_df.inputFiles()
        ]
        uncompacted_names = [
            name
            for name in append_numbers
            if append_numbers[name] > previous_manifest.appends
        ]
        uncompacted_names += sorted(
            set(external_files) - set(previous_manifest.other_files)
        )
        next_manifest = _CompactionManifest(
            max([previous_manifest.appends, *append_numbers.values()]), external_files
        )
        return [f"{self.path}/{name}" for name in uncompacted_names], next_manifest

    def compaction_number(self) -> int:
        return self.compacted.latest_batch("compaction") or 0

    def replaced_by(self, compaction_number: int) -> _CompactionManifest:
        if not compaction_number:
            return _CompactionManifest()
        return _CompactionManifest(
            **json.loads(self.files.read_bytes(self._replaced_file(compaction_number)))
        )

    def announce(self, manifest: _CompactionManifest) -> BatchId:
        """Write a compaction manifest. It takes effect only once the returned batch is committed."""
        compaction_number = self.files.last_number(self._replaced_file) + 1
        self.files.publish_bytes(
            self._replaced_file(compaction_number),
            json.dumps(asdict(manifest)).encode(),
        )
        return BatchId("compaction", compaction_number)

    def _unlisted_appends(self) -> range:
        last_indexed = self.ledger.latest_batch("append") or 0
        return range(
            last_indexed + 1,
            self.files.last_number(self._append_folder, last_indexed) + 1,
        )

    def _append_folder(self, append_number: int) -> str:
        return f"{self.path}/append-{append_number:08d}"

    def _replaced_file(self, compaction_number: int) -> str:
        return f"{self.path}/_replaced/{compaction_number:08d}.json"


def _parse_append_number(name: str) -> int:
    return int(match[1]) if (match := APPEND_NAME_PATTERN.fullmatch(name)) else 0


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)
