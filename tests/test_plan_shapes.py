"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re
from datetime import date

import pytest

from stopline.jobs.dashboard import chart_cube, chart_records
from stopline.jobs.reports import write_count_cube
from stopline.operators.dashboard import DashboardFilters
from stopline.operators.hints import repartition_if_needed
from stopline.plans import (
    cameras,
    dashboard,
    hotspots,
    inputs,
    maps,
    records,
    reports,
    trends,
)
from stopline.session import temporary_setting
from stopline.vision.boxes import to_boxes
from stopline.vision.crowds.packs import in_first_chunk

FROM_NEW_YEAR_SLICE = DashboardFilters(date_from=date(2025, 1, 1))


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with temporary_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        hotspots.hotspots,
        hotspots.hotspot_persistence,
        hotspots.severity_risk_ranking,
        trends.violation_pattern_rules,
        records.cross_source_matches,
        dashboard.dashboard_filter_options,
        dashboard.saved_view_top_locations,
        cameras.detect_violations_job,
        cameras.confidence_threshold_sweep,
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    assert not re.search(r"Window \[.*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_count_by_type_prunes_columns_and_pushes_down_filter(
    spark, awkward_dir, plan_of
):
    plan = plan_of(reports.count_by_type(spark, awkward_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<violation_type:string>"
    }
    assert "In(violation_type" in plan


def test_timestamp_is_parsed_once_across_filters(spark, awkward_dir, plan_of):
    assert (
        plan_of(dashboard.slice_by_hour(spark, awkward_dir)).count("concat(ts_text")
        == 1
    )


def test_top_locations_avoids_global_sort(spark, awkward_dir, plan_of):
    plan = plan_of(reports.top_locations(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [maps.sample_map_points, dashboard.saved_view_top_locations]
)
def test_per_group_limits_apply_before_the_shuffle(spark, awkward_dir, plan_of, query):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query(spark, awkward_dir)))


def test_date_filter_is_pushed_down_to_cleaned_table(
    spark, awkward_dir, plan_of, tmp_path
):
    cleaned_path = inputs.write_cleaned_feed(spark, awkward_dir)
    plan = plan_of(
        chart_records(spark, cleaned_path, f"{tmp_path}/none", FROM_NEW_YEAR_SLICE)
    )
    assert "GreaterThanOrEqual(ts,2025-01-01" in plan


def test_date_filter_prunes_cube_partitions(spark, awkward_dir, plan_of, tmp_path):
    write_count_cube(inputs.read_combined(spark, awkward_dir), str(tmp_path))
    plan = plan_of(chart_cube(spark, str(tmp_path), FROM_NEW_YEAR_SLICE))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-01-01", plan)


def test_crowded_image_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    boxes_df = to_boxes(inputs.table(spark, awkward_dir, inputs.DETECTIONS_TABLE))
    plan = plan_of(boxes_df.where(~in_first_chunk()))
    assert "Or(LessThan(det_index,0),GreaterThan(det_index,999))" in plan


def test_helmet_compliance_prunes_pixels_column(spark, awkward_dir, plan_of):
    assert "pixels" not in plan_of(
        cameras.helmet_compliance_by_location(spark, awkward_dir)
    )


def test_traffic_lights_are_broadcast_only_below_threshold(
    spark, awkward_dir, plan_of, monkeypatch
):
    assert "BroadcastExchange" in plan_of(
        cameras.detect_violations_job(spark, awkward_dir)
    )
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", 10)
    plan = plan_of(cameras.detect_violations_job(spark, awkward_dir))
    assert "SortMergeJoin" not in plan
    # Only the bitmap of images with traffic lights is still broadcast, and its size is bounded.
    assert all(
        "bit_or" in child_node
        for child_node in re.findall("BroadcastExchange.*\n(.*)", plan)
    )


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(10, numPartitions=parallelism)
    assert repartition_if_needed(partitioned_df, "id") is partitioned_df
    assert (
        repartition_if_needed(
            spark.range(10, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
