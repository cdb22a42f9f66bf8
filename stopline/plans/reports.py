"""Queries for the standard reports and the jobs that publish them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode
from pyspark.sql.types import StructType

from stopline.jobs import reports
from stopline.jobs.refresh import full_refresh
from stopline.operators import counts
from stopline.operators.combining import align_to_schema
from stopline.plans import inputs
from stopline.plans.cameras import FINDINGS_SQL
from stopline.plans.inputs import COMBINED_SQL, STORE_TABLE, TIMED_FEED_SQL
from stopline.schemas import INT, LONG, STRING, build_schema
from stopline.sources.workspace import new_scratch_path


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned feed records with a non-null timestamp."""
    return counts.count_by(inputs.read_timed_feed(spark, data_dir))


TOTAL_COUNT_SQL = f"SELECT count(*) AS total FROM {TIMED_FEED_SQL}"


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records from both sources by hour of day. Null timestamps form a separate group."""
    return counts.by_hour(inputs.read_combined(spark, data_dir))


COUNT_BY_HOUR_SQL = (
    f"SELECT hour_of_day, count(*) AS total FROM {COMBINED_SQL} GROUP BY ALL"
)


def count_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records from both sources by day of week, starting with Sunday."""
    return counts.by_weekday(inputs.read_combined(spark, data_dir))


COUNT_BY_DOW_SQL = f"""
SELECT strftime(ts, '%a') AS day_short, count(*) AS total FROM {COMBINED_SQL} GROUP BY ALL"""


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records from both sources by violation type, sorted by count descending."""
    return counts.by_type(inputs.read_combined(spark, data_dir))


COUNT_BY_TYPE_SQL = (
    f"SELECT violation_type, count(*) AS total FROM {COMBINED_SQL} GROUP BY ALL"
)


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records from both sources by location, sorted by count descending."""
    return counts.by_location(inputs.read_combined(spark, data_dir))


COUNT_BY_LOCATION_SQL = (
    f"SELECT location, count(*) AS total FROM {COMBINED_SQL} GROUP BY ALL"
)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five locations by violation count across both sources."""
    return counts.top_locations(inputs.read_combined(spark, data_dir))


TOP_LOCATIONS_SQL = (
    f"{COUNT_BY_LOCATION_SQL} ORDER BY total DESC, location NULLS FIRST LIMIT 5"
)


def type_by_hour_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts by violation type into 24 fixed hour-of-day columns."""
    return counts.type_by_hour(inputs.read_combined(spark, data_dir))


TYPE_BY_HOUR_CROSSTAB_SQL = f"""
SELECT violation_type,
       {", ".join(f"count(*) FILTER (hour_of_day = {hour}) AS hour_{hour}" for hour in range(24))}
FROM {COMBINED_SQL} GROUP BY ALL"""


def count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped feed records by three-hour window of the day."""
    return counts.count_by_hour_window(inputs.read_timed_feed(spark, data_dir))


COUNT_BY_WINDOW_SQL = (
    f"SELECT hour_window, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL"
)


def count_by_daytype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped feed records by day type (weekday or weekend)."""
    return counts.by_day_type(inputs.read_timed_feed(spark, data_dir))


COUNT_BY_DAYTYPE_SQL = (
    f"SELECT day_type, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL"
)


def type_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped feed records by violation type and three-hour window."""
    return counts.by_type_and_window(inputs.read_timed_feed(spark, data_dir))


TYPE_BY_WINDOW_SQL = f"""
SELECT violation_type, hour_window, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL"""


def core_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six core reports and union the outputs into one DataFrame."""
    published_dfs = reports.publish_core_reports(
        spark,
        inputs.write_cleaned_feed(spark, data_dir),
        inputs.table_path(data_dir, STORE_TABLE),
        new_scratch_path(spark, "core-reports"),
    )
    published_dfs["xtab_type_by_hour"] = published_dfs["xtab_type_by_hour"].select(
        "violation_type",
        posexplode(array(*counts.HOUR_COLUMNS)).alias("hour_of_day", "total"),
    )
    renamed_dfs = {
        name: df.toDF("item", *df.columns[1:]) for name, df in published_dfs.items()
    }
    return _union_reports(
        renamed_dfs,
        build_schema(report=STRING, item=STRING, hour_of_day=INT, total=LONG),
    )


CORE_REPORTS_JOB_SQL = f"""
SELECT 'agg_by_hour' AS report, hour_of_day::VARCHAR AS item, NULL::INT AS hour_of_day, total
FROM ({COUNT_BY_HOUR_SQL})
UNION ALL SELECT 'agg_by_dow', day_short, NULL, total FROM ({COUNT_BY_DOW_SQL})
UNION ALL SELECT 'agg_by_type', violation_type, NULL, total FROM ({COUNT_BY_TYPE_SQL})
UNION ALL SELECT 'agg_by_location', location, NULL, total FROM ({COUNT_BY_LOCATION_SQL})
UNION ALL SELECT 'top_locations', location, NULL, total FROM ({TOP_LOCATIONS_SQL})
UNION ALL
SELECT 'xtab_type_by_hour', violation_type, cell::INT, count(*) FILTER (hour_of_day = cell)
FROM (SELECT *, unnest(range(24)) AS cell FROM {COMBINED_SQL}) GROUP BY ALL"""


def hotspot_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five time-pattern and hotspot reports and union them into one DataFrame."""
    published_dfs = reports.publish_hotspot_reports(
        spark,
        inputs.write_cleaned_feed(spark, data_dir),
        new_scratch_path(spark, "hotspot-reports"),
    )
    column_mapping = dict.fromkeys(("day_type", "violation_type", "location"), "item")
    renamed_dfs = {
        name: df.withColumnsRenamed(column_mapping)
        for name, df in published_dfs.items()
    }
    return _union_reports(
        renamed_dfs,
        build_schema(report=STRING, item=STRING, hour_window=INT, total=LONG),
    )


HOTSPOT_REPORTS_JOB_SQL = f"""
WITH places AS (SELECT location, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL)
SELECT 'violations_by_3hr_window' AS report, NULL::VARCHAR AS item, hour_window, total
FROM ({COUNT_BY_WINDOW_SQL})
UNION ALL SELECT 'violations_by_daytype', day_type, NULL, total FROM ({COUNT_BY_DAYTYPE_SQL})
UNION ALL SELECT 'type_vs_timewindow', * FROM ({TYPE_BY_WINDOW_SQL})
UNION ALL SELECT 'violations_by_location', location, NULL, total FROM places
UNION ALL SELECT 'hotspots', location, NULL, total FROM places
WHERE total > (SELECT avg(total) FROM places)"""


def build_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count cube for both sources, partitioned by date, and return it."""
    return reports.write_count_cube(
        inputs.read_combined(spark, data_dir), new_scratch_path(spark, "cube")
    )


BUILD_COUNT_CUBE_SQL = f"""
SELECT event_date, hour_of_day, location, violation_type, severity, count(*) AS total
FROM {COMBINED_SQL} GROUP BY ALL"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline and return each location's totals and top/hotspot flags."""
    return full_refresh(
        spark,
        inputs.table_path(data_dir, inputs.RAW_TABLE),
        *inputs.image_and_detection_paths(data_dir),
        store_path=inputs.copy_detector_store(spark, data_dir),
        output_path=new_scratch_path(spark, "refresh"),
        run_id="first",
    )


FULL_REFRESH_JOB_SQL = f"""
WITH places AS (
    SELECT location, count(*) AS total, count(*) FILTER (timed) AS timed_feed_total
    FROM (SELECT location, origin = 'feed' AND ts IS NOT NULL AS timed FROM {COMBINED_SQL}
          UNION ALL SELECT location, false FROM {FINDINGS_SQL} WHERE threshold_pct = 35)
    GROUP BY ALL)
SELECT location, total,
       row_number() OVER (ORDER BY total DESC, location NULLS FIRST) <= 5 AS is_top,
       timed_feed_total,
       coalesce(timed_feed_total > avg(nullif(timed_feed_total, 0)) OVER (), false) AS is_hotspot
FROM places"""


def _union_reports(report_dfs: dict[str, DataFrame], schema: StructType) -> DataFrame:
    aligned_dfs = [
        align_to_schema(df.withColumn("report", lit(name)), schema)
        for name, df in report_dfs.items()
    ]
    return reduce(DataFrame.union, aligned_dfs)
