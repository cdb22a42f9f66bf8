"""File operations through the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spread a stream's backlog over several micro-batches so that a failure loses little work.
FILES_PER_BATCH = 10_000
# The directory name Spark uses for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's readers ignore files and directories whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Files:
    """A wrapper around the Hadoop FileSystem that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether `path` exists. Errors other than a missing path are raised."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden names in `directory`, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def last_number(
        self, path_for_number: Callable[[int], str], last_known: int = 0
    ) -> int:
        """Return the highest number among consecutive paths after `last_known`, or `last_known` if none.

        Uses exponential search to avoid a directory listing, whose cost grows with every path.
        """
        step = 1
        while step:
            if self.exists(path_for_number(last_known + step)):
                last_known, step = last_known + step, step * 2
            else:
                step //= 2
        return last_known

    def make_folder(self, directory: str) -> None:
        """Create `directory` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staged: str, final: str) -> None:
        """Atomically rename a staged file or directory to its final path, failing if that exists."""
        if self.exists(final):
            raise FileExistsError(f"{final} exists already; is another writer running?")
        if not self._system.rename(self._path(staged), self._path(final)):
            raise OSError(f"could not rename {staged} to {final}")

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        staging_path = unique_path(path.rpartition("/")[0], "_staged")
        self.write_bytes(staging_path, content)
        self.publish(staging_path, path)

    @contextmanager
    def temporary_folder(
        self, parent: str, prefix: str, keep_on_failure: bool = False
    ) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete it when the block exits."""
        temp_dir = unique_path(parent, prefix)
        failed = True
        self.make_folder(temp_dir)
        try:
            yield temp_dir
            failed = False
        finally:
            if not (failed and keep_on_failure):
                self._system.delete(self._path(temp_dir), True)


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` whose name starts with `prefix`."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
