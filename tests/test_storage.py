"""Tests for versioned tables and the shared directory for intermediate results."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from stopline.schemas import DATE, LONG, build_schema
from stopline.sources.files import Files
from stopline.sources.parquet import read_files
from stopline.sources.versioned import BatchId, VersionedTable
from stopline.sources.workspace import materialize, scratch_folder, get_shared_folder
from tests.faults import inject_task_failures, stop_at_publish
from tests.rows import collect_column, make_df, write_rows

ROWS_SCHEMA = build_schema(value=LONG, day=DATE)
MONDAY = date(2025, 1, 13)
TUESDAY = date(2025, 1, 14)


@pytest.fixture
def rows(spark):
    return lambda day_by_value: make_df(
        spark,
        [{"value": n, "day": day} for n, day in day_by_value.items()],
        ROWS_SCHEMA,
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ROWS_SCHEMA, "day")
    table.append(rows({1: MONDAY, 2: TUESDAY, 3: None}))
    return table


def values(rows) -> list[int]:
    return sorted(collect_column(rows, "value"))


def test_replace_overwrites_only_target_partitions_with_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.replace([MONDAY, None], rows({4: None}))
    assert values(table.read()) == [2, 4]
    assert values(table.read([None, MONDAY])) == [4]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert values(snapshot_df) == [1, 2, 3]


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_number in (0, 0, 1, 2, 3, 1):
        table.append(rows({10 + batch_number: MONDAY}), BatchId("feed", batch_number))
    assert values(table.read()) == [1, 2, 3, 10, 11, 12, 13]
    assert not table.has_applied(BatchId("other"))


def test_failed_commit_leaves_table_unchanged(table, rows):
    with stop_at_publish("_versions"):
        table.replace([MONDAY], rows({4: MONDAY}), BatchId("fix"))
    assert values(table.read()) == [1, 2, 3]
    assert not table.has_applied(BatchId("fix"))


def test_task_retries_write_no_duplicates(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ROWS_SCHEMA, "day", regroup=False)
    table.append(inject_task_failures(rows({1: MONDAY, 2: TUESDAY}), 1))
    assert values(table.read()) == [1, 2]


def test_superseded_folders_are_listed_but_not_deleted(spark, table, rows):
    table.replace([MONDAY], rows({4: MONDAY}))
    (folder,) = table.superseded_folders()
    assert values(spark.read.parquet(folder)) == [1]


def test_compaction_merges_only_folders_in_same_tier(table, rows, monkeypatch):
    monkeypatch.setattr("stopline.sources.versioned.FOLDERS_PER_TIER", 2)
    tuesday_files = table.read([TUESDAY]).inputFiles()
    file_counts = []
    for value in (10, 11, 12):
        table.append(rows({value: MONDAY}))
        table.compact()
        file_counts.append(len(table.read([MONDAY]).inputFiles()))
    assert file_counts == [1, 2, 1]
    assert values(table.read()) == [1, 2, 3, 10, 11, 12]
    assert table.read([TUESDAY]).inputFiles() == tuesday_files


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("staged", "final"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        Files(spark, str(tmp_path)).publish(f"{tmp_path}/staged", f"{tmp_path}/final")
    assert (tmp_path / "final").read_text() == "final"


def test_read_files_handles_special_characters_in_names(spark, tmp_path):
    for value, name in enumerate(("plain", "a b+c%20", "[x]{y}*?", "é")):
        write_rows(tmp_path / f"{name}.parquet", [{"value": value}] * 2, ROWS_SCHEMA)
    uris_df = (
        spark.read.parquet(str(tmp_path))
        .filter("value > 0")
        .select("_metadata.file_path")
    )
    assert values(
        read_files(spark, set(collect_column(uris_df, "file_path")), ROWS_SCHEMA)
    ) == [1, 1, 2, 2, 3, 3]


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpointed_df = materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()


def test_scratch_folder_cleanup_preserves_parent(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    assert not Path(folder).exists()
    assert Path(get_shared_folder(spark)).exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
