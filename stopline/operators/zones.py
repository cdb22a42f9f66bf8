"""Hotspot zones, computed as connected components of dense grid cells.

Components are labeled within small square tiles, then merged across progressively larger tiles.
From the second level on, only cells on the boundaries of the previous tiles are processed. The
number of levels therefore depends on the map's extent (three for the whole globe) rather than a
component's diameter, and the tile size bounds the input to each task.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stopline.functions.numbers import floor_div
from stopline.operators.hotspots import filter_above_mean
from stopline.operators.maps import CELL_COLUMNS, count_per_cell
from stopline.sources.workspace import materialize

TILE_SIDE = 64
# Adjacency is symmetric, so only four of a cell's eight neighbors need to be checked.
NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_dense_zones(points: DataFrame) -> DataFrame:
    """Return the cells with more points than the average non-empty cell, labeled by zone."""
    return label_connected_cells(
        filter_above_mean(count_per_cell(points)).drop("mean_total")
    )


def label_connected_cells(cells: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Label each cell with its zone's first cell (zone_lat, zone_lon), zone_cells and zone_total."""
    cells = materialize(cells)
    bounds = [
        coalesce(agg_fn(name), lit(0))
        for name in CELL_COLUMNS
        for agg_fn in (F.min, F.max)
    ]
    south, north, west, east = cells.agg(*bounds).first()
    extent = max(north - south, east - west) + 1

    # A zone's id is the row-major index of its first cell, starting from the south-west corner.
    row = col("cell_lat") - south
    column = col("cell_lon") - west
    cells = cells.withColumns(
        {"row": row, "column": column, "zone": row * extent + column}
    )
    side = 1
    while side < extent:
        cells = materialize(_merge_tiles(cells, side, side * tile_side))
        side *= tile_side

    zone_stats = cells.groupBy("zone").agg(
        count("*").alias("zone_cells"), F.sum("total").alias("zone_total")
    )
    return cells.join(zone_stats, "zone").select(
        *CELL_COLUMNS,
        "total",
        (floor_div(col("zone"), extent) + south).alias("zone_lat"),
        (col("zone") % extent + west).alias("zone_lon"),
        "zone_cells",
        "zone_total",
    )


def _merge_tiles(cells: DataFrame, side: int, next_side: int) -> DataFrame:
    """Merge zones already resolved within tiles of size `side` into tiles of size `next_side`."""
    row, column = col("row"), col("column")
    on_boundary = (row % side).isin(0, side - 1) | (column % side).isin(0, side - 1)
    zone_mapping = (
        cells.where(on_boundary)
        .select("row", "column", "zone")
        .groupBy(floor_div(row, next_side), floor_div(column, next_side))
        .applyInPandas(_merge_adjacent_zones, "zone long, fused long")
    )
    joined_df = cells.join(zone_mapping, "zone", "left")
    return joined_df.withColumn("zone", coalesce("fused", "zone")).drop("fused")


def _merge_adjacent_zones(tile: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile and map each non-root zone to the lowest id in its component."""
    zone_by_cell = dict(zip(zip(tile["row"], tile["column"]), tile["zone"]))
    parent = {zone: zone for zone in zone_by_cell.values()}

    def find_root(zone: int) -> int:
        while parent[zone] != zone:
            parent[zone] = parent[parent[zone]]
            zone = parent[zone]
        return zone

    for (row, column), zone in zone_by_cell.items():
        for row_offset, column_offset in NEIGHBOR_OFFSETS:
            neighbor = zone_by_cell.get(
                (row + row_offset, column + column_offset), zone
            )
            min_root, max_root = sorted((find_root(zone), find_root(neighbor)))
            parent[max_root] = min_root
    zone_mapping = [
        (zone, find_root(zone)) for zone in parent if find_root(zone) != zone
    ]
    return pd.DataFrame(zone_mapping, columns=["zone", "fused"], dtype="int64")
