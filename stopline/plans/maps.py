"""Queries for the hotspot map."""

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import ingest
from stopline.jobs.dashboard import publish_map
from stopline.operators import maps
from stopline.operators.reconcile import geocode_to_cells
from stopline.operators.zones import find_dense_zones
from stopline.plans import inputs
from stopline.plans.dashboard import IN_WINTER_SQL, WINTER_SLICE
from stopline.plans.inputs import FEED_SQL, POINTS_SQL, RAW_TABLE, STORE_TABLE
from stopline.plans.records import LOCATION_KEY_SQL
from stopline.sources.workspace import new_scratch_path


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map center as the mean latitude and longitude of the cleaned feed."""
    return maps.compute_mean_position(inputs.feed(spark, data_dir))


MAP_CENTER_SQL = f"""
SELECT avg(latitude) FILTER (NOT isnan(latitude)) AS center_latitude,
       avg(longitude) FILTER (NOT isnan(longitude)) AS center_longitude,
       count(*) FILTER (NOT isnan(latitude)) AS latitudes,
       count(*) FILTER (NOT isnan(longitude)) AS longitudes
FROM {FEED_SQL}"""


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per grid cell at four zoom levels."""
    return maps.build_density_grid(inputs.read_map_points(spark, data_dir))


GRID_CELLS_SQL = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_lat,
       floor(longitude * cells_per_degree)::BIGINT AS cell_lon, count(*) AS total
FROM (SELECT *, unnest([8, 32, 128, 512]) AS cells_per_degree FROM {POINTS_SQL})"""

MAP_DENSITY_GRID_SQL = f"{GRID_CELLS_SQL} GROUP BY ALL"


def map_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the winter slice's map layers from the cleaned table and return the grid layer."""
    output_dir = new_scratch_path(spark, "map")
    ingest.clean_feed(
        spark, inputs.table_path(data_dir, RAW_TABLE), f"{output_dir}/cleaned"
    )
    return publish_map(
        spark, f"{output_dir}/cleaned", f"{output_dir}/layers", WINTER_SLICE
    )["grid"]


MAP_LAYERS_JOB_SQL = f"{GRID_CELLS_SQL} WHERE {IN_WINTER_SQL} GROUP BY ALL"


def map_detector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode detector records using feed coordinates and count them by grid cell and type."""
    return geocode_to_cells(
        inputs.table(spark, data_dir, STORE_TABLE),
        inputs.read_map_points(spark, data_dir),
    )


MAP_DETECTOR_CELLS_SQL = f"""
WITH cells AS (
    SELECT {LOCATION_KEY_SQL} AS place, floor(latitude * 128)::BIGINT AS cell_lat,
           floor(longitude * 128)::BIGINT AS cell_lon, count(*) AS points
    FROM {POINTS_SQL} GROUP BY ALL),
homes AS (
    FROM cells
    QUALIFY 1 = row_number() OVER (PARTITION BY place ORDER BY points DESC, cell_lat, cell_lon))
SELECT cell_lat, cell_lon, violation_type, count(*) AS total
FROM detected_violations LEFT JOIN homes ON place = {LOCATION_KEY_SQL} GROUP BY ALL"""


def map_heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel-smoothed violation density on a grid of 256 nodes per degree."""
    return maps.build_heat_surface(inputs.read_map_points(spark, data_dir))


MAP_HEAT_SURFACE_SQL = f"""
WITH scaled AS (SELECT latitude * 256 AS y, longitude * 256 AS x FROM {POINTS_SQL}),
rows AS (SELECT *, unnest(range(y::BIGINT - 3, y::BIGINT + 4)) AS node_lat FROM scaled),
nodes AS (SELECT *, unnest(range(x::BIGINT - 3, x::BIGINT + 4)) AS node_lon FROM rows)
SELECT node_lat, node_lon,
       sum(greatest(1 - ((y - node_lat) ^ 2 + (x - node_lon) ^ 2) / 4, 0)) AS heat
FROM nodes GROUP BY ALL HAVING heat >= 0.001"""


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into zones (connected components)."""
    return find_dense_zones(inputs.read_map_points(spark, data_dir))


HOTSPOT_ZONES_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT * FROM (SELECT floor(latitude * 128)::BIGINT AS cell_lat,
                          floor(longitude * 128)::BIGINT AS cell_lon, count(*) AS total
                   FROM {POINTS_SQL} GROUP BY ALL)
    QUALIFY total > avg(total) OVER ()),
reached AS (
    SELECT *, [cell_lat, cell_lon] AS origin FROM dense
    UNION
    SELECT dense.*, origin FROM reached JOIN dense
      ON abs(dense.cell_lat - reached.cell_lat) <= 1
     AND abs(dense.cell_lon - reached.cell_lon) <= 1)
SELECT cell_lat, cell_lon, total, zone[1] AS zone_lat, zone[2] AS zone_lon,
       count(*) OVER (PARTITION BY zone) AS zone_cells,
       (sum(total) OVER (PARTITION BY zone))::BIGINT AS zone_total
FROM (SELECT cell_lat, cell_lon, total, min(origin) AS zone FROM reached GROUP BY ALL)"""


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a weighted sample of up to 20 violations per grid cell, so sparse areas stay visible."""
    return maps.sample_per_cell(inputs.read_map_points(spark, data_dir))
