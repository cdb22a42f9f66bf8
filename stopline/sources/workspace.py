"""Storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from stopline.session import temporary_setting
from stopline.sources.files import Files, unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, a cached result keeps every shuffle partition, however few rows it has.
COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# Without this, a finished write's shuffle files stay on disk until the next garbage collection.
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless the session is local."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stopline-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return unique_path(get_shared_folder(spark), purpose)


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder inside the shared folder."""
    parent = get_shared_folder(spark)
    return Files(spark, parent).temporary_folder(parent, purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating their lineage."""
    folder = get_shared_folder(rows.sparkSession)
    context = rows.sparkSession.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def write_table(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write `rows` as Parquet under `parent` (default: the shared folder) and read them back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has size statistics.
    """
    spark = rows.sparkSession
    path = unique_path(parent or get_shared_folder(spark), "table")
    with temporary_setting(spark, RELEASE_SHUFFLES_SETTING, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a `write_table` function whose tables are deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows: write_table(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors and unpersist on exit. Lost partitions are recomputed."""
    with temporary_setting(rows.sparkSession, COALESCE_CACHED_SETTING, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
