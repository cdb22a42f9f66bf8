"""Fault injection helpers for failure and recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stopline.sources.files import Files

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_publish(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before the block publishes a path containing `path_part`."""
    original_publish = Files.publish

    def failing_publish(files: Files, staged: str, final: str) -> None:
        if path_part in final:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_publish(files, staged, final)

    with patch.object(Files, "publish", failing_publish), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def inject_task_failures(df: DataFrame, num_failures: int) -> DataFrame:
    """Return the same rows, failing each task's first `num_failures` attempts after their output."""
    message = INJECTED_FAILURE_MESSAGE

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() < num_failures:
            raise OSError(message)

    return df.mapInArrow(yield_then_fail, df.schema)
