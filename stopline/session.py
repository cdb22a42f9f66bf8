"""SparkSession setup and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "stopline",
    "spark.ui.enabled": "false",
    # Unlike the INT96 default, this encoding lets date filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site per column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by `settings`."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return set_utc_timezone(SparkSession.builder.config(conf=conf).getOrCreate())


def set_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all report dates, hours and weekdays use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a Spark config value within a `with` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
