"""Tests for the streaming jobs. Each batch is processed by a new job that resumes from the checkpoint."""

from datetime import datetime, timedelta

import pytest

from stopline.schemas import CAMERA_IMAGES, FINDING, OBJECT_DETECTIONS, RAW_VIOLATIONS
from stopline.sources.csv_drops import HEADER
from stopline.sources.detector_store import append_findings
from stopline.streaming.bursts import BurstAlerts
from stopline.streaming.counts import DashboardCounts, HourlyCounts
from stopline.streaming.detection import StreamingFindings
from stopline.streaming.hotspots import DailyHotspots
from stopline.streaming.ingest import CsvIngestStream, FeedDeduplicator
from tests.faults import stop_at_publish
from tests.rows import (
    NOON,
    RED,
    collect_multiset,
    make_box,
    make_solid_raster,
    list_parquet_files,
    make_feed_row,
    make_df,
    make_detections,
    make_picture,
    make_record,
    collect_tuples,
    write_rows,
)

SESSION_GAP = timedelta(seconds=600)


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, folder, schema):
        folder.mkdir()
        self.folder, self._schema = folder, schema

    def land(self, *rows: dict) -> None:
        write_rows(
            self.folder / f"{len(list_parquet_files(self.folder))}.parquet",
            rows,
            self._schema,
        )


@pytest.fixture
def feed(tmp_path):
    return LandingDirectory(tmp_path / "feed", RAW_VIOLATIONS)


@pytest.fixture
def catch_up(spark, tmp_path):
    """Provide a function that runs a job on all available input and returns its output table."""

    def run_job(job_cls, *source_dirs):
        job = job_cls(spark, *map(str, source_dirs), f"{tmp_path}/out")
        job.start(availableNow=True).awaitTermination()
        return job.read()

    return run_job


def test_each_csv_file_is_ingested_exactly_once(feed, catch_up):
    csv_text = f"{HEADER}\nR1,,A,Speeding,Car,high\nR2,,A,Parking,Car,1\n"
    (feed.folder / "first.csv").write_text(csv_text)
    catch_up(CsvIngestStream, feed.folder)
    (feed.folder / "second + last.csv").write_text(csv_text)
    (feed.folder / "empty.csv").write_text(HEADER)
    cleaned_rows = collect_multiset(
        catch_up(CsvIngestStream, feed.folder), "file_name", "severity"
    )
    assert cleaned_rows == {("first.csv", 0): 1, ("second + last.csv", 0): 1}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_across_restarts(feed, catch_up, monkeypatch, broadcast_rows):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", broadcast_rows)
    rows = (
        make_feed_row(severity=None),
        make_feed_row(violation_id=None),
        make_feed_row(ts_text=None),
    )
    feed.land(*rows, *rows)
    catch_up(FeedDeduplicator, feed.folder)
    non_key_overrides = {"latitude": 1.0, "received_at": NOON + timedelta(days=400)}
    feed.land(*(row | non_key_overrides for row in rows), make_feed_row(severity=0))
    with stop_at_publish("/records/"):
        catch_up(FeedDeduplicator, feed.folder)
    deduplicated_rows = collect_multiset(
        catch_up(FeedDeduplicator, feed.folder), "violation_id", "ts", "severity"
    )
    assert deduplicated_rows == {
        ("R1", NOON, 0): 2,
        ("R1", None, 3): 1,
        (None, NOON, 3): 3,
    }


def test_hourly_counts_include_late_rows_exactly_once_after_failure(feed, catch_up):
    feed.land(make_feed_row(received_at=NOON + timedelta(days=1)))
    assert collect_tuples(catch_up(HourlyCounts, feed.folder)) == [
        (NOON, "Speeding", 1, 0)
    ]
    feed.land(make_feed_row(received_at=NOON + timedelta(days=400)))
    with stop_at_publish("/counts/"):
        catch_up(HourlyCounts, feed.folder)
    assert collect_tuples(catch_up(HourlyCounts, feed.folder)) == [
        (NOON, "Speeding", 2, 1)
    ]


def test_dashboard_counts_update_from_each_source_independently(
    spark, feed, catch_up, tmp_path
):
    source_dirs = (feed.folder, tmp_path / "store")
    total_cols = ("feed_total", "detector_total")
    feed.land(make_feed_row(), make_feed_row(severity=None))
    assert collect_tuples(catch_up(DashboardCounts, *source_dirs), *total_cols) == [
        (1, 0)
    ]
    append_findings(make_df(spark, [make_record()], FINDING), f"{tmp_path}/store")
    assert collect_tuples(catch_up(DashboardCounts, *source_dirs), *total_cols) == [
        (1, 1)
    ]


def test_hotspot_is_retracted_when_no_longer_above_mean(feed, catch_up):
    feed.land(make_feed_row(), make_feed_row(), make_feed_row(location=None))
    assert collect_tuples(catch_up(DailyHotspots, feed.folder)) == [
        (NOON.date(), "A", 2, 1.5)
    ]
    feed.land(make_feed_row(location=None))
    assert collect_tuples(catch_up(DailyHotspots, feed.folder)) == []
    feed.land(make_feed_row(location=None))
    with stop_at_publish("/hotspots/"):
        catch_up(DailyHotspots, feed.folder)
    assert collect_tuples(catch_up(DailyHotspots, feed.folder)) == [
        (NOON.date(), None, 3, 2.5)
    ]


def test_late_record_merges_sessions_across_week_boundary(feed, catch_up):
    midnight = datetime(2025, 1, 13)
    timestamps = [midnight + step * SESSION_GAP for step in range(-10, 6)]
    next_session_ts = timestamps[-1] + SESSION_GAP + timedelta(microseconds=1)
    feed.land(
        *(
            make_feed_row(ts=ts)
            for ts in (*timestamps, next_session_ts)
            if ts != midnight
        )
    )
    assert collect_tuples(catch_up(BurstAlerts, feed.folder)) == [
        ("A", timestamps[0], timestamps[9], 10, 0)
    ]
    feed.land(make_feed_row(ts=midnight, severity=5))
    with stop_at_publish("/alerts/"):
        catch_up(BurstAlerts, feed.folder)
    assert collect_tuples(catch_up(BurstAlerts, feed.folder)) == [
        ("A", timestamps[0], timestamps[-1], 16, 1)
    ]


def test_findings_wait_for_image_and_are_recomputed_on_late_detections(
    catch_up, tmp_path
):
    images = LandingDirectory(tmp_path / "pictures", CAMERA_IMAGES)
    detections = LandingDirectory(tmp_path / "detections", OBJECT_DETECTIONS)

    def run_and_collect_findings() -> list[tuple]:
        findings_df = catch_up(StreamingFindings, images.folder, detections.folder)
        return sorted(collect_tuples(findings_df, "image_id", "rule_name"))

    rider_boxes = make_box("moped", 10, 10, 30, 30), make_box("person", 15, 15, 25, 25)
    detections.land(
        *(
            row
            for image_id in (1, 2, 3)
            for row in make_detections(*rider_boxes, image_id=image_id)
        )
    )
    assert run_and_collect_findings() == []

    images.land(make_picture(1, make_solid_raster(RED)), make_picture(2))
    assert run_and_collect_findings() == [(1, "no_helmet"), (2, "no_helmet")]

    detections.land(
        *make_detections(
            *rider_boxes,
            make_box("helmet", 15, 15, 25, 20),
            make_box("traffic", 0, 0, 2, 2),
        )
    )
    with stop_at_publish("/findings/"):
        run_and_collect_findings()
    assert run_and_collect_findings() == [(1, "red_light_jump"), (2, "no_helmet")]
