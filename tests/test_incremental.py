"""Test incremental merges, upserts and backfills under failures, reruns and late-arriving data."""

import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from stopline.jobs import incremental
from stopline.jobs.incremental import (
    CurrentRecords,
    backfill_dates,
    merge_daily_counts,
    upsert_records,
)
from stopline.jobs.ingest import clean_feed
from stopline.schemas import RAW_VIOLATIONS
from stopline.sources import deliveries
from stopline.sources.dated_records import DatePartitionedTable
from stopline.sources.tables import read_cleaned
from stopline.sources.versioned import BatchId
from tests.faults import INJECTED_FAILURE_MESSAGE, stop_at_publish
from tests.rows import (
    NOON,
    collect_multiset,
    list_parquet_files,
    make_feed_row,
    make_df,
    collect_tuples,
    write_rows,
)

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 20) for month in (1, 2, 3))
SECOND_VERSION_FILE = "0000000002.json"


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a Parquet file to the raw feed and returns the feed directory."""

    def write_delivery(*rows: dict) -> str:
        raw_dir = tmp_path / "raw"
        write_rows(
            raw_dir / f"{len(list_parquet_files(raw_dir))}.parquet",
            rows,
            RAW_VIOLATIONS,
        )
        return str(raw_dir)

    return write_delivery


def test_interrupted_merge_resumes_without_double_counting(spark, deliver, tmp_path):
    raw_path = deliver(
        *(
            make_feed_row(location=None, received_at=ts)
            for ts in (JANUARY, FEBRUARY, MARCH)
        )
    )
    with stop_at_publish(SECOND_VERSION_FILE):
        merge_daily_counts(spark, raw_path, f"{tmp_path}/counts")
    merged = collect_tuples(merge_daily_counts(spark, raw_path, f"{tmp_path}/counts"))
    assert merged == [(NOON.date(), None, "Speeding", 3, MARCH)]

    files = list_parquet_files(tmp_path)
    assert (
        collect_tuples(merge_daily_counts(spark, raw_path, f"{tmp_path}/counts"))
        == merged
    )
    assert list_parquet_files(tmp_path) == files


def test_merge_picks_up_new_rows_in_already_processed_month(spark, deliver, tmp_path):
    merge_daily_counts(spark, deliver(make_feed_row()), f"{tmp_path}/counts")
    merged_df = merge_daily_counts(
        spark, deliver(make_feed_row(received_at=JANUARY)), f"{tmp_path}/counts"
    )
    assert collect_tuples(merged_df, "total", "last_received_at") == [(2, JANUARY)]


def test_file_with_equal_or_earlier_received_at_is_ingested_once(
    spark, deliver, tmp_path
):
    counts_path = f"{tmp_path}/counts"
    upsert_paths = (f"{tmp_path}/records", f"{tmp_path}/quarantine")
    for delivery_num, received_at in enumerate([JANUARY, JANUARY, NOON], 1):
        raw_path = deliver(
            make_feed_row(violation_id=f"R{delivery_num}", received_at=received_at)
        )
        for _ in range(2):
            assert collect_tuples(
                merge_daily_counts(spark, raw_path, counts_path), "total"
            ) == [(delivery_num,)]
            assert (
                upsert_records(spark, raw_path, *upsert_paths).count() == delivery_num
            )


def test_incremental_run_reads_only_new_file_and_writes_one_partition_per_table(
    spark, deliver, tmp_path
):
    def run_incremental_jobs(raw_path: str) -> None:
        merge_daily_counts(spark, raw_path, f"{tmp_path}/tables/counts")
        upsert_records(
            spark, raw_path, f"{tmp_path}/tables/records", f"{tmp_path}/quarantine"
        )

    days = [
        month.replace(day=day)
        for month in (JANUARY, FEBRUARY, MARCH)
        for day in range(1, 9)
    ]
    run_incremental_jobs(
        deliver(
            *(make_feed_row(violation_id=str(ts), ts=ts, received_at=ts) for ts in days)
        )
    )
    existing_files = list_parquet_files(tmp_path / "tables")
    with patch.object(
        deliveries, "read_files", wraps=deliveries.read_files
    ) as read_spy:
        run_incremental_jobs(
            deliver(
                make_feed_row(violation_id=str(days[0]), ts=days[0], received_at=MARCH)
            )
        )
    assert {Path(uri).name for call in read_spy.mock_calls for uri in call.args[1]} == {
        "1.parquet"
    }
    written_partitions = sorted(
        file.parent.name
        for file in list_parquet_files(tmp_path / "tables") - existing_files
    )
    assert len(written_partitions) == 2
    assert (
        written_partitions[0].startswith("bucket=")
        and written_partitions[1] == "event_date=2025-01-01"
    )


def test_file_modified_after_ingestion_raises(spark, deliver, tmp_path):
    raw_path = deliver(make_feed_row())
    merge_daily_counts(spark, raw_path, f"{tmp_path}/counts")
    write_rows(Path(raw_path, "0.parquet"), [make_feed_row()] * 2, RAW_VIOLATIONS)
    with pytest.raises(ValueError, match="0.parquet has changed"):
        merge_daily_counts(spark, raw_path, f"{tmp_path}/counts")


def test_upsert_inserts_updates_deletes_and_resumes(spark, deliver, tmp_path):
    raw_path = deliver(
        *(
            make_feed_row(violation_id=name)
            for name in ("updated", "deleted", "unchanged", None)
        ),
        make_feed_row(violation_id="updated", severity=1, received_at=FEBRUARY),
        make_feed_row(violation_id="updated", severity=None, received_at=FEBRUARY),
        make_feed_row(
            violation_id="deleted", violation_type=None, received_at=FEBRUARY
        ),
        make_feed_row(violation_id="inserted", severity=None, received_at=FEBRUARY),
        make_feed_row(violation_id=None, received_at=FEBRUARY),
    )
    upsert_paths = f"{tmp_path}/records", f"{tmp_path}/quarantine"
    with stop_at_publish(SECOND_VERSION_FILE):
        upsert_records(spark, raw_path, *upsert_paths)
    before = collect_tuples(
        CurrentRecords(spark, *upsert_paths).read(), "violation_id", "severity"
    )
    assert sorted(before) == [("deleted", 3), ("unchanged", 3), ("updated", 3)]

    deliver(
        make_feed_row(violation_id="unchanged", received_at=FEBRUARY.replace(day=21))
    )
    after = collect_tuples(
        upsert_records(spark, raw_path, *upsert_paths), "violation_id", "severity"
    )
    assert sorted(after) == [("inserted", 0), ("unchanged", 3), ("updated", 1)]
    assert collect_multiset(spark.read.parquet(upsert_paths[1]), "received_at") == {
        (NOON,): 1,
        (FEBRUARY,): 1,
    }


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_stale_version_does_not_restore_deleted_record(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", broadcast_rows)
    records = CurrentRecords(spark, f"{tmp_path}/records", f"{tmp_path}/quarantine")
    tombstone = make_feed_row(violation_type="Withdrawn", received_at=MARCH)
    for batch_num, rows in enumerate(
        ([tombstone], [make_feed_row(), make_feed_row(violation_id="R2")])
    ):
        records.upsert(
            make_df(spark, rows, RAW_VIOLATIONS), BatchId("by-hand", batch_num)
        )
    assert collect_tuples(records.read(), "violation_id") == [("R2",)]


def test_backfill_rewrites_only_partitions_with_new_rows(spark, deliver, tmp_path):
    raw_path = deliver(
        *(make_feed_row(ts=ts, received_at=JANUARY) for ts in (NOON, JANUARY)),
        *(make_feed_row(ts=ts, received_at=MARCH) for ts in (JANUARY, JANUARY, MARCH)),
        make_feed_row(ts_text=None, received_at=MARCH),
    )
    cleaned_path = f"{tmp_path}/cleaned"
    cutoff = date(2025, 3, 1)
    backfill_dates(spark, raw_path, cleaned_path, received_before=cutoff)
    untouched_files = list_parquet_files(
        Path(cleaned_path, f"event_date={NOON.date()}")
    )

    assert set(
        collect_tuples(
            backfill_dates(spark, raw_path, cleaned_path, received_from=cutoff)
        )
    ) == {
        (NOON.date(), 1, 1, False),
        (JANUARY.date(), 1, 3, True),
        (MARCH.date(), 0, 1, True),
        (None, 0, 1, True),
    }
    assert (
        list_parquet_files(Path(cleaned_path, f"event_date={NOON.date()}"))
        == untouched_files
        != set()
    )

    files = list_parquet_files(tmp_path)
    assert set(
        collect_multiset(backfill_dates(spark, raw_path, cleaned_path), "rewritten")
    ) == {(False,)}
    assert list_parquet_files(tmp_path) == files
    assert read_cleaned(spark, cleaned_path).count() == 6


@pytest.mark.parametrize("added", [2, 5])
def test_backfill_from_directory_with_only_new_delivery(
    spark, deliver, tmp_path, added
):
    cleaned_path = f"{tmp_path}/cleaned"
    backfill_dates(spark, deliver(*[make_feed_row()] * 3), cleaned_path)
    new_path = write_rows(
        tmp_path / "new" / "0.parquet", [make_feed_row()] * added, RAW_VIOLATIONS
    )
    total = 3 + added
    assert collect_tuples(backfill_dates(spark, new_path, cleaned_path)) == [
        (NOON.date(), 3, total, True)
    ]
    assert collect_tuples(backfill_dates(spark, new_path, cleaned_path)) == [
        (NOON.date(), total, total, False)
    ]
    assert spark.read.parquet(cleaned_path).count() == total


def test_backfill_recovers_from_failure_during_partition_swap(spark, deliver, tmp_path):
    def delete_partition_and_fail(*_: object) -> None:
        shutil.rmtree(tmp_path / "cleaned" / f"event_date={NOON.date()}")
        raise OSError(INJECTED_FAILURE_MESSAGE)

    cleaned_path = f"{tmp_path}/cleaned"
    backfill_dates(spark, deliver(*[make_feed_row()] * 3), cleaned_path)
    new_path = write_rows(tmp_path / "new.parquet", [make_feed_row()], RAW_VIOLATIONS)
    with patch.object(
        DatePartitionedTable, "_swap_in", delete_partition_and_fail
    ), pytest.raises(OSError):
        backfill_dates(spark, new_path, cleaned_path)
    for raw_path, total in [
        (new_path, 4),
        (deliver(make_feed_row()), 5),
        (new_path, 5),
    ]:
        backfill_dates(spark, raw_path, cleaned_path)
        assert spark.read.parquet(cleaned_path).count() == total


def test_backfill_cleans_each_delivered_row_once(spark, deliver, tmp_path, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    original_clean = incremental.clean

    def count_rows(batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        incremental,
        "clean",
        lambda df: original_clean(df.mapInArrow(count_rows, df.schema)),
    )
    raw_path = deliver(*[make_feed_row()] * 3, *[make_feed_row(received_at=MARCH)] * 2)
    backfill_dates(spark, raw_path, f"{tmp_path}/cleaned", received_before=MARCH.date())
    assert row_count.value == 3
    backfill_dates(spark, raw_path, f"{tmp_path}/cleaned", received_from=MARCH.date())
    assert row_count.value == 5


def test_backfill_counts_edge_case_rows_and_unchanged_partitions(
    spark, deliver, tmp_path
):
    def run_backfill(**date_range: date) -> set[tuple]:
        return set(
            collect_tuples(backfill_dates(spark, raw_path, cleaned_path, **date_range))
        )

    ancient_ts = datetime(999, 1, 2)
    cleaned_path = f"{tmp_path}/cleaned"
    edge_cases = [
        make_feed_row(ts=ancient_ts),
        make_feed_row(violation_id=None, ts_text=None),
        make_feed_row(ts_text=""),
    ]
    raw_path = deliver(
        make_feed_row(),
        *edge_cases,
        *(row | {"received_at": MARCH} for row in edge_cases * 2),
    )
    assert run_backfill(received_before=NOON.date()) == set()
    initial_counts = {NOON.date(): 1, ancient_ts.date(): 1, None: 2}
    assert run_backfill(received_before=MARCH.date()) == {
        (day, 0, n, True) for day, n in initial_counts.items()
    }
    with stop_at_publish("/rows"):
        run_backfill(received_from=MARCH.date())
    assert run_backfill(received_from=date.max) == {
        (day, n, n, False) for day, n in initial_counts.items()
    }
    assert run_backfill(received_from=MARCH.date()) == {
        (NOON.date(), 1, 1, False),
        (ancient_ts.date(), 1, 3, True),
        (None, 2, 6, True),
    }
    assert read_cleaned(spark, cleaned_path).count() == 10


def test_backfill_rejects_table_not_partitioned_by_date(spark, deliver, tmp_path):
    raw_path = deliver(make_feed_row(), make_feed_row(received_at=MARCH))
    cleaned_path = f"{tmp_path}/cleaned"
    clean_feed(spark, raw_path, cleaned_path)
    with pytest.raises(FileExistsError, match="would hide"):
        backfill_dates(spark, raw_path, cleaned_path, received_from=MARCH.date())
    assert read_cleaned(spark, cleaned_path).count() == 2
