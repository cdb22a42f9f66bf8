"""The whole batch chain behind one entry point."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from stopline.jobs import detector, ingest, reports
from stopline.schemas import LONG, STRING, build_schema
from stopline.sources.files import Files
from stopline.sources.parquet import read_parquet

log = logging.getLogger(__name__)

LOCATION_TOTALS = build_schema(location=STRING, total=LONG)


def full_refresh(
    spark: SparkSession,
    raw_path: str,
    pictures_path: str,
    detections_path: str,
    store_path: str,
    output_path: str,
    run_id: str,
) -> DataFrame:
    """Clean the feed, append the rules' findings to the store and publish all eleven reports.

    Each stage leaves a marker under `run_id` when it is done. A failure stops the run; starting it
    again with the same `run_id` skips the finished stages, and a new `run_id` refreshes everything.
    Returns an overview of the locations from the written reports.
    """
    files = Files(spark, output_path)
    cleaned, core, hotspots = (
        f"{output_path}/{name}" for name in ("cleaned", "core", "hotspots")
    )

    def stage(job: Callable, *paths: str) -> None:
        marker = f"{output_path}/_finished/{run_id}/{job.__name__}"
        if files.exists(marker):
            log.info("%s: finished earlier in run %s", job.__name__, run_id)
            return
        log.info("%s: starting", job.__name__)
        job(spark, *paths)
        files.write_bytes(marker, b"")

    stage(ingest.clean_feed, raw_path, cleaned)
    stage(reports.publish_hotspot_reports, cleaned, hotspots)
    stage(detector.append_detected, pictures_path, detections_path, store_path)
    stage(reports.publish_core_reports, cleaned, store_path, core)
    return _build_location_overview(spark, core, hotspots)


def _build_location_overview(
    spark: SparkSession, core: str, hotspots: str
) -> DataFrame:
    def report(path: str, column: str) -> DataFrame:
        return read_parquet(spark, path, LOCATION_TOTALS).withColumnRenamed(
            "total", column
        )

    stacked = report(f"{core}/agg_by_location", "total")
    for path, column in (
        (f"{core}/top_locations", "top"),
        (f"{hotspots}/violations_by_location", "timed"),
        (f"{hotspots}/hotspots", "hot"),
    ):
        stacked = stacked.unionByName(report(path, column), allowMissingColumns=True)
    return stacked.groupBy("location").agg(
        F.max("total").alias("total"),
        (count("top") > 0).alias("is_top"),
        coalesce(F.max("timed"), lit(0)).alias("timed_feed_total"),
        (count("hot") > 0).alias("is_hotspot"),
    )
