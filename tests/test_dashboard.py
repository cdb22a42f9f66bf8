"""Tests for dashboard filters, charts and exports."""

import csv
import json
from datetime import date, datetime

import pytest

from stopline.jobs import dashboard, reports
from stopline.operators.dashboard import DashboardFilters, get_view_top_locations
from stopline.schemas import DASHBOARD_VIEWS, RECORD
from tests.awkward import EDGE_CASE_TEXTS
from tests.rows import (
    NOON,
    collect_multiset,
    collect_column,
    make_df,
    make_record,
    collect_tuples,
    write_rows,
)

JANUARY_SLICE = DashboardFilters(
    ["Speeding"], 2, 4, date(2025, 1, 1), date(2025, 1, 31)
)


@pytest.fixture
def sources(tmp_path):
    """Return a factory that writes a cleaned table and returns its path and a nonexistent store path."""
    return lambda rows: (
        write_rows(tmp_path / "cleaned.parquet", rows, RECORD),
        f"{tmp_path}/none",
    )


def test_filters_include_bounds_and_exclude_nulls(spark):
    included = [
        {"severity": 2, "ts": datetime(2025, 1, 1)},
        {"severity": 4, "ts": datetime(2025, 1, 31, 23, 59, 59, 999999)},
    ]
    excluded = [
        *({"severity": severity} for severity in (1, 5, None)),
        *(
            {"ts": ts}
            for ts in (datetime(2024, 12, 31, 23, 59), datetime(2025, 2, 1), None)
        ),
        *({"violation_type": name} for name in ("speeding", None)),
    ]
    rows = [make_record(violation_id="in", **row) for row in included] + [
        make_record(**row) for row in excluded
    ]
    assert collect_column(
        JANUARY_SLICE.of(make_df(spark, rows, RECORD)), "violation_id"
    ) == ["in", "in"]


def test_empty_type_filter_returns_no_rows(spark):
    assert (
        DashboardFilters(types=[]).of(make_df(spark, [make_record()], RECORD)).isEmpty()
    )


def test_location_chart_includes_empty_string_and_excludes_null(spark, sources):
    paths = sources(
        [
            make_record(location=name)
            for name in (None, None, None, "", "", "A", "B", "C")
        ]
    )
    assert set(collect_multiset(dashboard.chart_records(spark, *paths, places=3))) == {
        ("by_hour", "12", 8),
        ("by_day", "Wednesday", 8),
        ("by_type", "Speeding", 8),
        *(("top_locations", *bar) for bar in (("", 2), ("A", 1), ("B", 1))),
    }


@pytest.mark.parametrize("places", [2, 21])
def test_rejects_out_of_range_top_location_count(spark, sources, places):
    with pytest.raises(ValueError, match="3 to 20"):
        dashboard.chart_records(spark, *sources([make_record()]), places=places)


def test_rerun_overwrites_entire_cube(spark, sources, tmp_path):
    cube_path = f"{tmp_path}/cube"
    reports.publish_count_cube(
        spark, *sources([make_record(ts=datetime(2025, 1, 2))]), cube_path
    )
    paths = sources([make_record(), make_record(ts=None)])
    rebuilt_df = reports.publish_count_cube(spark, *paths, cube_path)
    assert collect_multiset(rebuilt_df, "event_date") == {(NOON.date(),): 1, (None,): 1}
    expected_df = dashboard.chart_records(spark, *paths, JANUARY_SLICE)
    assert collect_multiset(
        dashboard.chart_cube(spark, cube_path, JANUARY_SLICE)
    ) == collect_multiset(expected_df)


def test_csv_export_round_trips_through_python_csv_reader(spark, sources, tmp_path):
    texts = (*EDGE_CASE_TEXTS, "lone\rreturn")
    paths = sources(
        [make_record(location=text, ts=NOON.replace(microsecond=1)) for text in texts]
    )
    for _ in range(2):
        dashboard.export_csv(spark, *paths, f"{tmp_path}/export")
    (export_path,) = (tmp_path / "export").glob("*.csv")
    with export_path.open(encoding="utf-8", newline="") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert [row["location"] for row in rows] == [text or "" for text in texts]
    assert {row["ts"] for row in rows} == {"2025-01-15 12:00:00.000001"}


def test_json_export_writes_explicit_nulls_and_epoch_milliseconds(
    spark, sources, tmp_path
):
    paths = sources(
        [make_record(location=None, vehicle_type="", ts=NOON.replace(microsecond=1999))]
    )
    dashboard.export_json(spark, *paths, f"{tmp_path}/export")
    (export_path,) = (tmp_path / "export").glob("*.json")
    assert json.loads(export_path.read_text()) == {
        "violation_id": "R1",
        "ts_ms": 1736942400001,
        "location": None,
        "violation_type": "Speeding",
        "vehicle_type": "",
        "severity": 3,
        "date_ms": 1736899200000,
        "hour_of_day": 12,
        "day_name": "Wednesday",
    }


def test_view_uses_its_own_severity_range_and_top_n(spark):
    rows = [make_record(location=f"L{number:02}", severity=9) for number in range(40)]
    view = {"view_id": 1, "violation_types": ["Speeding"], "top_n": 30}
    views_df = make_df(
        spark, [view | {"severity_min": 0, "severity_max": 2**31 - 1}], DASHBOARD_VIEWS
    )
    top_locations_df = get_view_top_locations(make_df(spark, rows, RECORD), views_df)
    assert sorted(collect_tuples(top_locations_df, "place", "location")) == [
        (n + 1, f"L{n:02}") for n in range(30)
    ]
