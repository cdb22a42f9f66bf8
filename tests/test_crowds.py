"""Tests for the crowded-image (skew) algorithms against brute-force pairwise box comparison."""

import random

import pytest

from stopline.plans import cameras, inputs
from stopline.schemas import OBJECT_DETECTIONS
from stopline.session import temporary_setting
from stopline.vision.boxes import to_boxes
from stopline.vision.crowds.counting import count_containment
from stopline.vision.crowds.covering import find_largest_overlaps
from stopline.vision.crowds.packs import MAX_CHUNK_SIZE, apply_with_skew_split
from stopline.vision.suppression import suppress_duplicates
from tests import awkward
from tests.expected import assert_matches_sql, get_reference_sql
from tests.rows import (
    make_box,
    collect_column,
    make_df,
    make_detections,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def two_kinds(spark):
    """Split two images' detections into two halves and yield them as rows and box DataFrames.

    AQE partition coalescing is disabled so that the work runs across many tasks.
    """
    rng = random.Random(4)
    rows = (
        awkward.generate_detections(rng, 1, 900)[:900]
        + awkward.generate_detections(rng, 2, 6)[:6]
    )
    halves = rows[::2], rows[1::2]
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield halves, [
            to_boxes(make_df(spark, half, OBJECT_DETECTIONS), 0) for half in halves
        ]


def same_image_pairs(
    left_rows: list[dict], right_rows: list[dict]
) -> list[tuple[dict, dict]]:
    return [
        (a, b) for a in left_rows for b in right_rows if a["image_id"] == b["image_id"]
    ]


def detection_key(row: dict) -> tuple[int, int]:
    return row["image_id"], row["det_index"]


def collect_nonzero(df) -> dict:
    return {
        (image_id, det_index): value
        for image_id, det_index, value in collect_tuples(df)
        if value
    }


def test_containment_counts_match_brute_force_across_bands(two_kinds):
    rows, box_dfs = two_kinds
    expected = {}
    for a, b in same_image_pairs(*rows):
        if all(
            b[f"{axis}1"] <= (a[f"{axis}1"] + a[f"{axis}2"]) / 2 <= b[f"{axis}2"]
            for axis in "xy"
        ):
            expected |= {
                detection_key(row): expected.get(detection_key(row), 0) + 1
                for row in (a, b)
            }
    assert (
        collect_nonzero(count_containment(*box_dfs, ["image_id"], band_marks=16))
        == expected
    )


def test_largest_overlaps_match_brute_force(two_kinds):
    rows, box_dfs = two_kinds
    expected = {}
    for a, b in same_image_pairs(*rows):
        width, height = (
            min(a[f"{axis}2"], b[f"{axis}2"]) - max(a[f"{axis}1"], b[f"{axis}1"])
            for axis in "xy"
        )
        if width > 0 and height > 0:
            expected[detection_key(a)] = max(
                expected.get(detection_key(a), 0), width * height
            )
    assert collect_nonzero(find_largest_overlaps(*box_dfs, ["image_id"])) == expected


def test_chunked_suppression_matches_sequential_reference(spark, awkward_dir):
    result_df = suppress_duplicates(
        inputs.table(spark, awkward_dir, inputs.DETECTIONS_TABLE), pack_limit=2
    )
    assert_matches_sql(result_df, cameras.SUPPRESS_OVERLAPPING_BOXES_SQL, awkward_dir)


@pytest.mark.parametrize("pack_limit", [MAX_CHUNK_SIZE, 5])
def test_suppressed_box_does_not_suppress_others_in_overlap_chain(spark, pack_limit):
    overlap_chain = make_detections(
        *(make_box("car", 3 * n, 0, 3 * n + 10, 10) for n in range(20))
    )
    result_df = suppress_duplicates(
        make_df(spark, overlap_chain, OBJECT_DETECTIONS), pack_limit=pack_limit
    )
    suppressed_by = collect_column(result_df.orderBy("det_index"), "suppressed_by")
    assert suppressed_by == [n - 1 if n % 2 else None for n in range(20)]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write three images: one normal, one spanning two chunks, one sparse with negative indexes."""
    rng = random.Random(5)
    crowded_rows = awkward.generate_detections(rng, 2, MAX_CHUNK_SIZE + 200)
    for row in crowded_rows:
        row.update(
            {coord: row[coord] + 7 * (row["det_index"] % 30) for coord in ("x1", "x2")}
        )
    negative_index_rows = [
        row | {"det_index": row["det_index"] - 30}
        for row in awkward.generate_detections(rng, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        camera_images=[
            awkward.generate_picture(random.Random(0), n) for n in (1, 2, 3)
        ],
        object_detections=awkward.generate_detections(rng, 1)
        + crowded_rows
        + negative_index_rows,
    )


@pytest.mark.parametrize(
    "query",
    [
        cameras.sample_light_colors,
        cameras.rider_helmet_check,
        cameras.confidence_threshold_sweep,
    ],
)
def test_query_matches_reference_on_mixed_crowded_and_normal_images(
    spark, crowded_dir, query
):
    assert_matches_sql(query(spark, crowded_dir), get_reference_sql(query), crowded_dir)


def test_light_colors_match_reference_above_broadcast_limit(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", 0)
    query = cameras.sample_light_colors
    assert_matches_sql(query(spark, crowded_dir), get_reference_sql(query), crowded_dir)


def test_images_without_lights_keep_metadata_when_pixels_are_dropped(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", 0)
    query = cameras.detector_daily_yield
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


def test_high_det_index_alone_does_not_trigger_skew_handling(spark):
    boxes_df = to_boxes(
        make_df(
            spark,
            make_detections(make_box("car", 0, 0, 1, 1), first=5_000),
            OBJECT_DETECTIONS,
        )
    )
    assert (
        apply_with_skew_split(
            boxes_df, lambda df: df, lambda _: pytest.fail("no crowd")
        ).count()
        == 1
    )
