"""The data behind the hotspot map, reduced so far that a browser can draw it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    explode,
    floor,
    isnan,
    least,
    lit,
    log,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from stopline.functions.numbers import floor_div, deterministic_uniform
from stopline.operators.cleaning import drop_null_timestamps, has_valid_severity
from stopline.operators.combining import align_to_schema
from stopline.operators.counts import count_by
from stopline.schemas import POSITION

CELL_COLUMNS = ["cell_lat", "cell_lon"]
CELLS_PER_DEGREE = 128
ZOOM_LEVELS = (8, 32, 128, 512)

NODES_PER_DEGREE = 256
HEAT_RADIUS_NODES = 2
MIN_HEAT = 0.001

POINTS_PER_CELL = 20


def has_positions(records: DataFrame) -> bool:
    """Whether the records carry the two optional columns that a map needs."""
    return set(POSITION.names) <= {name.lower() for name in records.columns}


def compute_mean_position(records: DataFrame) -> DataFrame:
    """One row: the mean of all known latitudes and longitudes, and how many each there are.

    Records without the position columns give null means, so callers can skip the map.
    """
    positions = align_to_schema(
        records if has_positions(records) else records.limit(0), POSITION
    )
    latitude, longitude = (when(~isnan(name), col(name)) for name in POSITION.names)
    return positions.agg(
        avg(latitude).alias("center_latitude"),
        avg(longitude).alias("center_longitude"),
        count(latitude).alias("latitudes"),
        count(longitude).alias("longitudes"),
    )


def filter_map_points(records: DataFrame) -> DataFrame:
    """The timed, rated records with a plausible position; (0, 0) is how a failed fix shows."""
    latitude = col("latitude")
    longitude = col("longitude")
    on_globe = latitude.between(-90, 90) & longitude.between(-180, 180)
    return drop_null_timestamps(records).filter(
        has_valid_severity() & on_globe & ((latitude != 0) | (longitude != 0))
    )


def grid_cell_columns(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """The cell_lat and cell_lon of a point's grid cell."""
    return [
        floor(col(degrees) * cells_per_degree).alias(name)
        for degrees, name in zip(POSITION.names, CELL_COLUMNS)
    ]


def count_per_cell(
    points: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Points per occupied grid cell."""
    return count_by(points, *grid_cell_columns(cells_per_degree))


def build_density_grid(
    points: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Points per cell at several zoom levels; coarse cells are summed from the finest ones."""
    finest = max(levels)
    if any(finest % level for level in levels):
        raise ValueError(f"each zoom level must divide the finest one: {levels}")
    level = explode(lit(list(levels)))
    cells = count_per_cell(points, finest).withColumn("cells_per_degree", level)
    side = floor_div(lit(finest), col("cells_per_degree"))
    coarser = [floor_div(col(name), side).alias(name) for name in CELL_COLUMNS]
    return count_by(cells, "cells_per_degree", *coarser)


def build_heat_surface(
    points: DataFrame,
    nodes_per_degree: int = NODES_PER_DEGREE,
    radius: int = HEAT_RADIUS_NODES,
) -> DataFrame:
    """Kernel density on a lattice: a point adds 1 - (distance / radius)^2 to each node in reach.

    Each point lists the few nodes around it, and tasks sum per node before the shuffle.
    """
    y, x = (col(name) * nodes_per_degree for name in POSITION.names)
    steps = lit(list(range(1 - radius, radius + 1)))
    nodes = (
        points.withColumn("north", explode(steps))
        .withColumn("east", explode(steps))
        .withColumns(
            {"node_lat": floor(y) + col("north"), "node_lon": floor(x) + col("east")}
        )
    )
    dy = y - col("node_lat")
    dx = x - col("node_lon")
    falloff = (dy * dy + dx * dx) / radius**2
    heat = nodes.filter(falloff < 1).groupBy("node_lat", "node_lon")
    return heat.agg(F.sum(1 - falloff).alias("heat")).filter(col("heat") >= MIN_HEAT)


def sample_per_cell(
    points: DataFrame, size: int = POINTS_PER_CELL, seed: int = 0
) -> DataFrame:
    """Draw up to `size` points from every cell, each weighted by the points it stands for.

    Every point waits a random exponential time, and the first to be done are drawn. The times come
    from a hash of the point, so the draw is the same on every run and every partitioning.
    """
    shown = ("violation_id", "violation_type", *POSITION.names)
    alike = points.groupBy(*shown).agg(count("*").alias("copies"))
    waits = _smallest_exponential_keys(xxhash64(lit(seed), *shown), col("copies"), size)
    entrants = alike.select(*grid_cell_columns(), *shown, explode(waits).alias("wait"))
    # The limit on a row number is applied in each task first, so a hot cell stays spread out.
    draw_no = row_number().over(
        Window.partitionBy(*CELL_COLUMNS).orderBy("wait", *shown)
    )
    drawn = entrants.withColumn("draw_no", draw_no).filter(col("draw_no") <= size)
    return drawn.join(count_per_cell(points), CELL_COLUMNS).select(
        *CELL_COLUMNS,
        "draw_no",
        *shown,
        col("total").alias("cell_total"),
        (col("total") / least("total", lit(size))).alias("weight"),
    )


def _smallest_exponential_keys(key: Column, copies: Column, size: int) -> Column:
    """The `size` shortest of `copies` independent waits, which gives every copy its own chance.

    While n copies still wait, the next one is done after an exponential time of rate n.
    """

    def gap(done: Column) -> Column:
        return -log(deterministic_uniform(key, done)) / (copies - done)

    def wait(last: Column) -> Column:
        return aggregate(
            sequence(first, last), lit(0.0), lambda time, done: time + gap(done)
        )

    first = lit(0).cast("long")
    several = transform(sequence(first, least(copies, lit(size)) - 1), wait)
    return when(copies == 1, array(gap(first))).otherwise(several)
