"""Test map layers, zone labeling against a reference flood fill, and stratified point sampling."""

import itertools
import random
from collections import Counter

import pytest

from stopline.jobs.dashboard import publish_map
from stopline.operators import maps
from stopline.operators.dashboard import DashboardFilters
from stopline.operators.zones import label_connected_cells
from stopline.plans import inputs
from stopline.plans.inputs import POINTS_SQL
from stopline.plans.maps import sample_map_points
from stopline.schemas import LONG, POSITION, RECORD, build_schema
from tests.expected import ask
from tests.rows import (
    collect_multiset,
    make_df,
    make_record,
    collect_tuples,
    write_rows,
)

POSITIONED_RECORD_SCHEMA = build_schema(RECORD, POSITION)
CELLS_SCHEMA = build_schema(cell_lat=LONG, cell_lon=LONG, total=LONG)


def test_map_is_skipped_without_position_columns(spark, tmp_path):
    cleaned_path = write_rows(tmp_path / "cleaned.parquet", [make_record()], RECORD)
    assert publish_map(spark, cleaned_path, f"{tmp_path}/map") == {}
    assert not (tmp_path / "map").exists()
    assert collect_tuples(
        maps.compute_mean_position(make_df(spark, [make_record()], RECORD))
    ) == [(None, None, 0, 0)]


def test_filters_apply_to_layers_but_not_center(spark, tmp_path):
    rows = [
        make_record(latitude=1.0, longitude=-1.0),
        make_record(latitude=3.0, longitude=5.0, severity=5),
    ]
    cleaned_path = write_rows(
        tmp_path / "cleaned.parquet", rows, POSITIONED_RECORD_SCHEMA
    )
    layers = publish_map(
        spark, cleaned_path, f"{tmp_path}/map", DashboardFilters(severity_max=4)
    )
    assert collect_tuples(layers["center"]) == [(2.0, 2.0, 2, 2)]
    assert set(collect_tuples(layers["grid"])) == {
        (zoom, zoom, -zoom, 1) for zoom in maps.ZOOM_LEVELS
    }
    assert collect_multiset(layers["heat"], "heat") == {
        (1.0,): 1,
        (0.75,): 4,
        (0.5,): 4,
    }


def test_zoom_levels_must_nest(spark):
    with pytest.raises(ValueError, match="divide"):
        maps.build_density_grid(make_df(spark, [], POSITIONED_RECORD_SCHEMA), (3, 8))


def flood_fill(cells: set[tuple[int, int]]) -> set[tuple]:
    rows, unvisited = set(), set(cells)
    while unvisited:
        zone = [unvisited.pop()]
        for lat, lon in zone:
            neighbors = set(
                itertools.product(range(lat - 1, lat + 2), range(lon - 1, lon + 2))
            )
            zone.extend(neighbors & unvisited)
            unvisited -= neighbors
        rows |= {(*cell, 2, *min(zone), len(zone), 2 * len(zone)) for cell in zone}
    return rows


def random_cells() -> set[tuple[int, int]]:
    rng = random.Random(2)
    return {(rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(750)}


def winding_path_cells() -> set[tuple[int, int]]:
    """Return a single connected path of cells that repeatedly crosses tile boundaries."""
    horizontal_cells = {(lat, lon) for lat in range(0, 40, 2) for lon in range(40)}
    return horizontal_cells | {
        (lat, 40 if lat % 4 == 1 else -1) for lat in range(1, 39, 2)
    }


@pytest.mark.parametrize(
    "cells", [random_cells(), winding_path_cells()], ids=["scattered", "winding"]
)
def test_zones_match_reference_flood_fill(spark, cells):
    rows = [{"cell_lat": lat, "cell_lon": lon, "total": 2} for lat, lon in cells]
    assert collect_multiset(
        label_connected_cells(make_df(spark, rows, CELLS_SCHEMA), tile_side=4)
    ) == Counter(flood_fill(cells))


def test_sample_is_subset_of_input_and_weights_estimate_totals(spark, data_dir):
    columns = "violation_id, violation_type, latitude, longitude"
    cell_sql = "floor(latitude * 128)::BIGINT, floor(longitude * 128)::BIGINT"
    points = ask(data_dir, f"SELECT {cell_sql}, {columns} FROM {POINTS_SQL}")
    cell_totals = Counter(point[:2] for point in points)
    sampled_rows = sample_map_points(spark, data_dir).collect()

    assert Counter(row[:2] + row[3:7] for row in sampled_rows) <= Counter(points)
    assert sorted(
        (*row[:3], row.cell_total, row.weight) for row in sampled_rows
    ) == sorted(
        (*cell, sample_index + 1, total, total / min(20, total))
        for cell, total in cell_totals.items()
        for sample_index in range(min(20, total))
    )
    tolerance = 2 * sum(row.weight**2 for row in sampled_rows) ** 0.5
    for violation_type, total in Counter(point[3] for point in points).items():
        weights = [
            row.weight for row in sampled_rows if row.violation_type == violation_type
        ]
        assert sum(weights) == pytest.approx(total, abs=tolerance)


def test_sample_is_independent_of_partitioning(spark, awkward_dir):
    points_df = inputs.read_map_points(spark, awkward_dir)
    assert collect_multiset(
        maps.sample_per_cell(points_df.repartition(5))
    ) == collect_multiset(maps.sample_per_cell(points_df))


def test_duplicate_points_are_sampled_independently(spark):
    ids = ["copy"] * 30 + [f"R{number}" for number in range(70)]
    rows = [
        make_record(violation_id=i, latitude=n / 2, longitude=1.0)
        for n in range(100)
        for i in ids
    ]
    sample_counts = collect_multiset(
        maps.sample_per_cell(make_df(spark, rows, POSITIONED_RECORD_SCHEMA)),
        "violation_id",
    )
    # Expect 30% of the 2000 sampled rows, within about four standard deviations.
    assert sample_counts["copy",] == pytest.approx(600, abs=75)
