"""Boundary-condition tests for the camera violation rules."""

import re

import pytest

from stopline.schemas import CAMERA_IMAGES, OBJECT_DETECTIONS
from stopline.vision import boxes, lights, rules
from tests.faults import inject_task_failures
from tests.rows import (
    GREEN,
    NOON,
    RED,
    collect_multiset,
    make_box,
    make_solid_raster,
    make_df,
    make_detections,
    make_picture,
    collect_tuples,
)

MOTORCYCLE = make_box("Scooter", 10, 10, 30, 30)
# Area of 100 square pixels, centered at (20, 20).
RIDER = make_box("person", 15, 15, 25, 25)
# This light's stop line is at y = 40.
LIGHT = make_box("traffic light", 0, 36, 4, 44)
CAR = make_box("car", 40, 30, 60, 41)

# Scene name -> (boxes on a red image, expected findings as (rule_name, det_index) pairs).
SCENES = {
    "pedestrian": ([RIDER], set()),
    "bare rider": ([MOTORCYCLE, RIDER], {("no_helmet", 1)}),
    "center on the corner": (
        [MOTORCYCLE, make_box("PERSON", 25, 25, 35, 35)],
        {("no_helmet", 1)},
    ),
    "center just outside": ([MOTORCYCLE, make_box("person", 25, 25, 35.1, 35)], set()),
    "label with a space": ([MOTORCYCLE, RIDER | {"label": " person"}], set()),
    "inverted motorcycle": ([make_box("moped", 30, 30, 10, 10), RIDER], set()),
    "on two motorcycles": ([MOTORCYCLE, MOTORCYCLE, RIDER], {("no_helmet", 2)}),
    "helmet over 2%": (
        [MOTORCYCLE, RIDER, make_box("helmet", 15, 14, 17.1, 16)],
        set(),
    ),
    "two helmets of 2%": (
        [
            MOTORCYCLE,
            RIDER,
            make_box("helmet", 15, 14, 17, 16),
            make_box("helmet", 20, 14, 22, 16),
        ],
        {("no_helmet", 1)},
    ),
    "doubtful helmet": (
        [
            MOTORCYCLE,
            RIDER | {"conf": 0.35},
            make_box("helmet", 15, 15, 25, 25, conf=0.349),
        ],
        {("no_helmet", 1)},
    ),
    "two riders": (
        [MOTORCYCLE, RIDER, RIDER, make_box("helmet", 15, 15, 25, 25)],
        set(),
    ),
    "three riders on two": (
        [
            MOTORCYCLE,
            MOTORCYCLE,
            RIDER,
            RIDER,
            RIDER,
            make_box("helmet", 15, 15, 25, 25),
        ],
        {("triple_riding", 0), ("triple_riding", 1)},
    ),
    "past the line": (
        [LIGHT, CAR, CAR | {"label": "bicycle"}],
        {("red_light_jump", 1)},
    ),
    "on the line": ([LIGHT, CAR | {"y2": 40.0}], set()),
    "first light governs": ([LIGHT | {"y2": 47.0, "conf": 0.4}, LIGHT, CAR], set()),
}


@pytest.fixture(scope="module")
def staged(spark):
    def make_input_dfs(images: list[dict], detections: list[dict]):
        return make_df(spark, images, CAMERA_IMAGES), make_df(
            spark, detections, OBJECT_DETECTIONS
        )

    return make_input_dfs


@pytest.fixture(scope="module")
def all_scenes(staged):
    """Build the input DataFrames with one image per scene and every detection duplicated."""
    images = [
        make_picture(n, make_solid_raster(RED), location=name)
        for n, name in enumerate(SCENES)
    ]
    detections_per_image = [
        make_detections(*scene_boxes, image_id=n)
        for n, (scene_boxes, _) in enumerate(SCENES.values())
    ]
    return staged(images, [row for rows in detections_per_image for row in rows] * 2)


@pytest.fixture(scope="module")
def findings(all_scenes):
    return rules.find_violations(*all_scenes).collect()


@pytest.mark.parametrize("name", SCENES)
def test_scene_produces_expected_findings(findings, name):
    actual = [
        (row.rule_name, row.det_index) for row in findings if row.location == name
    ]
    assert sorted(actual) == sorted(SCENES[name][1])


def test_findings_have_rule_attributes_and_capture_time(findings):
    assert {
        (row.violation_type, row.vehicle_type, row.severity, row.ts) for row in findings
    } == {
        ("No Helmet", "Motorbike", 3, NOON),
        ("Triple Riding", "Motorbike", 4, NOON),
        ("Red Light Jumping", "Car", 5, NOON),
    }
    assert all(re.fullmatch("[0-9a-f]{8}", row.violation_id) for row in findings)


def test_findings_and_ids_are_deterministic_across_task_retries(all_scenes, findings):
    images_df, detections_df = all_scenes
    retried_df = rules.find_violations(
        inject_task_failures(images_df.repartition(2), 1), detections_df
    )
    assert sorted(retried_df.collect()) == sorted(findings)


def test_findings_are_unchanged_when_lights_exceed_broadcast_limit(
    all_scenes, findings, monkeypatch
):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", 0)
    assert sorted(rules.find_violations(*all_scenes).collect()) == sorted(findings)


def test_invalid_pixel_data_disables_only_red_light_rule(staged):
    images = [
        make_picture(1, pixels=None),
        make_picture(2, pixels=make_solid_raster(RED).tobytes()[:-1]),
    ]
    detections_per_image = [
        make_detections(MOTORCYCLE, RIDER, LIGHT, CAR, image_id=image_id)
        for image_id in (1, 2, 3)
    ]
    findings_df = rules.find_violations(
        *staged(images, [row for rows in detections_per_image for row in rows])
    )
    assert collect_multiset(findings_df, "image_id", "rule_name") == {
        (1, "no_helmet"): 1,
        (2, "no_helmet"): 1,
    }


def test_is_red_uses_strict_thresholds_and_supports_all_channel_layouts(staged):
    expected_by_color = {
        (121, 90, 90): (121, 90, 90, True),
        (120, 0, 0): (120, 0, 0, False),
        (200, 170, 0): (200, 170, 0, False),
        (200, 0, 170): (200, 0, 170, False),
        (255, 1, 2, 0): (255, 1, 2, True),
        (200,): (200, 200, 200, False),
    }
    images = [
        make_picture(n, make_solid_raster(color))
        for n, color in enumerate(expected_by_color)
    ]
    detections = [
        row
        for n in range(len(expected_by_color))
        for row in make_detections(LIGHT, image_id=n)
    ]
    colors_df = lights.light_colors(*staged(images, detections)).orderBy("image_id")
    assert collect_tuples(colors_df, "red", "green", "blue", "is_red") == list(
        expected_by_color.values()
    )


def test_center_pixel_rounds_half_to_even_and_clamps_to_image_bounds(staged):
    raster = make_solid_raster(GREEN)
    raster[3, 1] = RED
    detections = make_detections(
        make_box("traffic", 0.5, 1.5, 2.5, 3.5), make_box("traffic", -9, 50, -5, 1e300)
    )
    colors_df = lights.light_colors(
        *staged([make_picture(1, raster)], detections)
    ).orderBy("det_index")
    assert collect_tuples(colors_df, "pixel_x", "pixel_y", "is_red") == [
        (1, 3, True),
        (0, 47, False),
    ]


def test_inverted_box_has_zero_area_and_keeps_coordinate_order(staged):
    _, detections_df = staged(
        [], make_detections(make_box("Van", 4.5, 3.5, -0.5, -1.5))
    )
    assert collect_tuples(boxes.classify(detections_df)) == [
        (1, 0, "car", 2.0, 1.0, 0.0, 4, 4, 0, -2)
    ]


def test_annotations_include_traffic_light_and_each_violation(staged):
    detections = make_detections(LIGHT, MOTORCYCLE | {"y2": 45.0}, RIDER, RIDER, RIDER)
    annotations_df = rules.find_annotations(
        *staged([make_picture(1, make_solid_raster(RED))], detections)
    )
    assert sorted(collect_tuples(annotations_df, "det_index", "annotation")) == [
        (0, "Traffic Light (Red)"),
        (1, "Red Light Jump"),
        (1, "Triple Riding"),
        *((det_index, "No Helmet") for det_index in (2, 3, 4)),
    ]
