"""Tests for the detector store: schema drift, failed appends, compaction and reprocessing."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from stopline.jobs import detector
from stopline.plans import inputs
from stopline.schemas import DETECTED_VIOLATIONS, FINDING, INT, STRING, build_schema
from stopline.sources.detector_store import (
    Compaction,
    append_findings,
    read_store,
    list_superseded_paths,
)
from stopline.sources.tables import open_findings_table
from tests.faults import INJECTED_FAILURE_MESSAGE, inject_task_failures, stop_at_publish
from tests.rows import (
    NOON,
    collect_multiset,
    list_parquet_files,
    make_df,
    make_record,
    make_store_row,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def findings(spark):
    """Return a factory for findings that share all six record columns and differ only in det_index."""
    base_row = make_record(image_id=1, rule_name="no_helmet")
    return lambda *indexes: make_df(
        spark, [base_row | {"det_index": n} for n in indexes], FINDING
    )


@pytest.fixture
def store(tmp_path):
    write_rows(
        tmp_path / "store" / "old.parquet", [make_store_row()] * 2, DETECTED_VIOLATIONS
    )
    return f"{tmp_path}/store"


def test_missing_store_reads_as_empty_and_is_not_created(spark, tmp_path):
    empty_df = read_store(spark, f"{tmp_path}/none")
    assert empty_df.schema.simpleString() == DETECTED_VIOLATIONS.simpleString()
    assert empty_df.isEmpty()
    assert not (tmp_path / "none").exists()


def test_corrupt_store_file_fails_the_read(spark, store, tmp_path):
    (tmp_path / "store" / "bad.parquet").write_text(
        "damage that is made up for the test"
    )
    with pytest.raises(Exception, match="bad.parquet"):
        read_store(spark, store).collect()


def test_drifted_batch_is_aligned_by_column_name(spark, tmp_path):
    drifted_schema = build_schema(
        Severity=INT, label=STRING, Timestamp=STRING, Violation_ID=STRING
    )
    row = dict(zip(drifted_schema.names, (4, "x", "2025-01-15T12:00:00", "ab")))
    path = write_rows(tmp_path / "drifted.parquet", [row], drifted_schema)
    assert collect_tuples(read_store(spark, path)) == [
        ("ab", "2025-01-15T12:00:00", None, None, None, 4)
    ]


def test_append_creates_store_with_only_record_columns(spark, findings, tmp_path):
    assert append_findings(findings(0, 1), f"{tmp_path}/new") == 2
    inspection_df = detector.inspect_store(spark, f"{tmp_path}/new")
    assert collect_tuples(inspection_df, "row_no", "row_count", "column_count") == [
        (1, 2, 6),
        (2, 2, 6),
    ]
    assert inspection_df.columns[1:7] == DETECTED_VIOLATIONS.names


def test_append_is_idempotent_and_keeps_distinct_findings_with_identical_records(
    spark, findings, store
):
    appended_counts = [
        append_findings(findings(*indexes), store)
        for indexes in ((0, 1), (0, 1), (1, 2))
    ]
    assert appended_counts == [2, 0, 1]
    assert collect_multiset(read_store(spark, store), "violation_id") == {
        ("0a1b2c3d",): 2,
        ("R1",): 3,
    }


def test_same_image_id_from_different_sources_is_not_deduplicated(
    spark, findings, store
):
    uploaded_df = findings(0).withColumn("source", lit("uploads"))
    assert [append_findings(df, store) for df in [findings(0), uploaded_df] * 2] == [
        1,
        1,
        0,
        0,
    ]


def test_inspect_store_shows_all_columns_when_first_batch_has_missing_columns(
    spark, store
):
    write_rows(Path(store, "0.parquet"), [make_store_row()], DETECTED_VIOLATIONS[:4])
    actual = collect_multiset(
        detector.inspect_store(spark, store), "vehicle_type", "severity", "column_count"
    )
    assert actual == {("Car", 3, 6): 2, (None, None, 6): 1}


def test_readers_see_all_records_before_during_and_after_compaction(
    spark, findings, store
):
    for day in range(1, 7):
        rows = [
            make_store_row(ts=NOON.replace(month=1 + day % 2), location=""),
            make_store_row(ts_text="?"),
        ]
        write_rows(
            Path(store, f"day [{day}] é%20", "part.parquet"), rows, DETECTED_VIOLATIONS
        )
    snapshot_df = read_store(spark, store)
    compaction = Compaction(spark, store)
    snapshot_rows = collect_multiset(snapshot_df)
    append_findings(findings(0), store)
    all_rows = collect_multiset(read_store(spark, store))
    assert all_rows.total() == snapshot_rows.total() + 1 == 15

    with stop_at_publish("_compacted"):
        compaction.run()
    assert collect_multiset(read_store(spark, store)) == all_rows
    compaction.run()
    assert (
        collect_multiset(snapshot_df),
        collect_multiset(read_store(spark, store)),
    ) == (snapshot_rows, all_rows)
    assert (
        len(collect_multiset(read_store(spark, store, with_file=True), "store_file"))
        == 4
    )

    for rerun_compaction in (
        compaction.run,
        lambda: detector.compact_store(spark, store),
    ):
        rerun_compaction()
        assert collect_multiset(read_store(spark, store)) == all_rows
        assert (
            len(
                collect_multiset(read_store(spark, store, with_file=True), "store_file")
            )
            == 3
        )


def test_store_remains_usable_after_retention_deletes_superseded_files(
    spark, findings, store
):
    for det_index in range(3):
        append_findings(findings(det_index), store)
    detector.compact_store(spark, store)
    superseded_paths = list(map(Path, list_superseded_paths(spark, store)))
    assert len(superseded_paths) == 3
    for path in superseded_paths:
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert append_findings(findings(0, 1, 2, 3), store) == 1
    assert read_store(spark, store).count() == 6


def test_failed_append_commits_nothing_and_retry_appends_all_rows(
    spark, findings, store
):
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        append_findings(inject_task_failures(findings(0, 1), 9), store)
    with stop_at_publish(store):
        append_findings(findings(0, 1), store)
    assert read_store(spark, store).count() == 2
    assert append_findings(findings(0, 1), store) == 2
    assert read_store(spark, store).count() == 4


def test_reprocessing_replaces_findings_and_rerun_is_noop(spark, awkward_dir, tmp_path):
    input_paths = inputs.image_and_detection_paths(awkward_dir)
    detector.reprocess_findings(spark, *input_paths, str(tmp_path))
    outcomes = collect_multiset(
        detector.reprocess_findings(spark, *input_paths, str(tmp_path), 0.5), "outcome"
    )
    assert set(outcomes) == {("kept",), ("inserted",), ("deleted",)}
    findings_df = open_findings_table(spark, str(tmp_path)).read().drop("image_block")
    assert collect_multiset(findings_df) == collect_multiset(
        detector.detect_violations(spark, *input_paths, 0.5)
    )

    files_before = list_parquet_files(tmp_path)
    rerun_df = detector.reprocess_findings(spark, *input_paths, str(tmp_path), 0.5)
    assert set(collect_multiset(rerun_df, "outcome")) == {("kept",)}
    assert list_parquet_files(tmp_path) == files_before
