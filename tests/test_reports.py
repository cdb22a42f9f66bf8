"""Tests for the standard reports, hotspot detection and rankings."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from stopline.jobs import reports
from stopline.operators import counts, hotspots, trends
from stopline.operators.ranking import with_row_index, compute_score_ranks
from stopline.plans import inputs
from stopline.schemas import LONG, RECORD, build_schema
from stopline.session import temporary_setting
from tests.rows import (
    NOON,
    collect_multiset,
    collect_column,
    make_df,
    make_record,
    collect_tuples,
    write_rows,
)

SCORES_SCHEMA = build_schema(team=LONG, score=LONG)


def make_location_records(
    location_counts: dict[str | None, int], **overrides: object
) -> list[dict]:
    return [
        make_record(location=name, **overrides)
        for name, count in location_counts.items()
        for _ in range(count)
    ]


def read_in_file_order(directory) -> list[tuple]:
    tables = [pq.read_table(file) for file in sorted(directory.glob("*.parquet"))]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


@pytest.fixture
def cleaned_path(tmp_path):
    sunday_night = NOON + timedelta(days=4, hours=11)
    rows = [
        *make_location_records({"B": 2, "A": 2}),
        *make_location_records({"C": 5}, ts=sunday_night, violation_type="Wrong Lane"),
        *make_location_records({None: 2}, ts=None, violation_type="Red Light"),
    ]
    return write_rows(tmp_path / "cleaned.parquet", rows, RECORD)


def test_core_reports_are_sorted_and_overwritten_on_rerun(
    spark, cleaned_path, tmp_path
):
    for top_n in (5, 3):
        reports.publish_core_reports(
            spark, cleaned_path, f"{tmp_path}/none", str(tmp_path), top_n
        )
    assert not (tmp_path / "none").exists()
    assert read_in_file_order(tmp_path / "agg_by_hour") == [(None, 2), (12, 4), (23, 5)]
    assert read_in_file_order(tmp_path / "agg_by_dow") == [
        (None, 2),
        ("Sun", 5),
        ("Wed", 4),
    ]
    assert [total for _, total in read_in_file_order(tmp_path / "agg_by_type")] == [
        5,
        4,
        2,
    ]
    assert read_in_file_order(tmp_path / "agg_by_location") == [
        ("C", 5),
        (None, 2),
        ("A", 2),
        ("B", 2),
    ]
    assert read_in_file_order(tmp_path / "top_locations") == [
        ("C", 5),
        (None, 2),
        ("A", 2),
    ]
    assert read_in_file_order(tmp_path / "xtab_type_by_hour") == [
        ("Red Light", *[0] * 24),
        ("Speeding", *[0] * 12, 4, *[0] * 11),
        ("Wrong Lane", *[0] * 23, 5),
    ]


def test_hotspot_reports_exclude_null_timestamps(spark, cleaned_path, tmp_path):
    report_names = reports.publish_hotspot_reports(spark, cleaned_path, str(tmp_path))
    assert {name: read_in_file_order(tmp_path / name) for name in report_names} == {
        "violations_by_3hr_window": [(12, 4), (21, 5)],
        "violations_by_daytype": [("Weekday", 4), ("Weekend", 5)],
        "type_vs_timewindow": [("Speeding", 12, 4), ("Wrong Lane", 21, 5)],
        "violations_by_location": [("C", 5), ("A", 2), ("B", 2)],
        "hotspots": [("C", 5)],
    }


@pytest.mark.parametrize(
    "report",
    [
        counts.by_hour,
        counts.by_weekday,
        counts.by_location,
        counts.by_day_type,
        counts.by_type_and_window,
        counts.type_by_hour,
    ],
)
def test_report_from_cube_matches_report_from_records(spark, awkward_dir, report):
    records_df = inputs.read_combined(spark, awkward_dir)
    assert collect_tuples(
        report(counts.build_count_cube(records_df))
    ) == collect_tuples(report(records_df))


def test_hotspots_exclude_location_at_mean_and_ties_share_rank(spark):
    records_df = make_df(
        spark, make_location_records({"A": 4, None: 4, "B": 3, "C": 1}), RECORD
    )
    ranked_rows = collect_multiset(hotspots.rank_hotspots(records_df))
    assert ranked_rows == {(name, 4, 3.0, 12, 4 / 12, 1): 1 for name in ("A", None)}


def test_equal_location_counts_yield_no_hotspots_and_tier_zero(spark):
    records_df = make_df(spark, make_location_records({"A": 2, "B": 2}), RECORD)
    assert hotspots.rank_hotspots(records_df).isEmpty()
    assert collect_column(hotspots.assign_priority_tiers(records_df), "tier") == [0, 0]


def test_priority_tiers_apply_hotspot_rule_recursively(spark):
    records_df = make_df(
        spark, make_location_records({"A": 20, "B": 12, "C": 1, "D": 1, "E": 1}), RECORD
    )
    assert collect_column(
        hotspots.assign_priority_tiers(records_df).orderBy("location"), "tier"
    ) == [2, 1, 0, 0, 0]


def test_week_without_data_breaks_a_streak(spark):
    timestamps = [NOON + timedelta(weeks=week) for week in (0, 1, 3)]
    rows = [
        row
        for ts in timestamps
        for row in make_location_records({"A": 2, "B": 1}, ts=ts)
    ]
    persistence = collect_tuples(
        hotspots.compute_weekly_persistence(make_df(spark, rows, RECORD))
    )
    assert persistence == [("A", 3, date(2025, 1, 13), date(2025, 2, 3), 2)]


def test_daily_count_equal_to_threshold_is_not_a_spike(spark):
    # Six records every other day give a mean of 3 and a standard deviation of 3, so the threshold is 12.
    baseline_timestamps = [
        NOON - timedelta(days=days_ago) for days_ago in range(2, 30, 2)
    ]
    baseline_rows = [
        row
        for ts in baseline_timestamps
        for row in make_location_records({"A": 6, "B": 6}, ts=ts)
    ]
    records_df = make_df(
        spark, baseline_rows + make_location_records({"A": 12, "B": 13}), RECORD
    )
    assert collect_tuples(trends.find_spike_days(records_df, NOON.date())) == [
        ("B", NOON.date(), 13, 3.0, 3.0)
    ]


def test_score_ranks_match_brute_force(spark):
    rng = random.Random(1)
    scores = [2 ** rng.randrange(55) + rng.randrange(3) for _ in range(300)] + [
        1,
        2**53 - 1,
    ]
    scores_df = make_df(spark, [{"score": score} for score in scores], SCORES_SCHEMA)
    assert set(collect_tuples(compute_score_ranks(scores_df, "score"))) == {
        (
            score,
            1 + sum(other > score for other in scores),
            sum(s for s in scores if s >= score),
        )
        for score in scores
    }


def test_row_index_is_contiguous_when_group_spans_partitions(spark):
    group_sizes = {1: 200, 2: 1, 3: 30}
    rows = [
        {"team": team, "score": -n}
        for team, size in group_sizes.items()
        for n in range(size)
    ]
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        indexed_df, max_group_size = with_row_index(
            make_df(spark, rows, SCORES_SCHEMA), ["team"], ["score"], "place"
        )
    assert max_group_size == 200
    assert collect_multiset(indexed_df) == {
        (row["team"], row["score"], group_sizes[row["team"]] - 1 + row["score"]): 1
        for row in rows
    }
