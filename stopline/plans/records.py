"""Queries that combine and reconcile feed and detector records."""

from pyspark.sql import DataFrame, SparkSession

from stopline.operators import combining, matching, reconcile
from stopline.operators.cleaning import clean, prevent_timestamp_reparsing
from stopline.operators.features import with_calendar
from stopline.operators.inspection import get_first_rows
from stopline.plans import inputs
from stopline.plans.inputs import (
    COMBINED_SQL,
    FEED_SQL,
    RAW_TABLE,
    RECORD_COLUMNS_SQL,
    STORE_TABLE,
)
from stopline.schemas import POSITION, RECORD, build_schema
from stopline.sources.detector_store import read_store
from stopline.sources.workspace import new_scratch_path

FEED_ZONE = "Europe/Berlin"
DETECTOR_ZONE = "UTC"

LOCATION_KEY_SQL = """nullif(trim(regexp_replace(
    translate(location, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz__'),
    '_+', '_', 'g'), '_'), '')"""


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned feed and the detector store, tagging each record with its origin."""
    return inputs.read_combined(spark, data_dir)


COMBINE_SOURCES_SQL = f"SELECT {RECORD_COLUMNS_SQL}, origin FROM {COMBINED_SQL}"


def pad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align detector records to the cleaned table's schema, with null coordinates."""
    detector_df = combining.normalize_detector_records(
        inputs.table(spark, data_dir, STORE_TABLE)
    )
    return combining.align_to_schema(detector_df, build_schema(RECORD, POSITION))


PAD_COLUMNS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude
FROM {COMBINED_SQL} WHERE origin = 'detector'"""


def head_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest timestamped records across both sources for spot-checking."""
    return get_first_rows(inputs.read_timed_combined(spark, data_dir), ["ts"])


HEAD_N_SQL = f"""
{COMBINE_SOURCES_SQL} WHERE ts IS NOT NULL
ORDER BY ts, violation_id NULLS FIRST, location NULLS FIRST, violation_type,
         vehicle_type NULLS FIRST, severity NULLS FIRST, origin
LIMIT 5"""


def reports_without_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by type when the detector has never run and its store doesn't exist."""
    store_df = read_store(spark, new_scratch_path(spark, "store"))
    return combining.compute_detector_share_by_type(
        combining.union_sources(inputs.feed(spark, data_dir), store_df)
    )


REPORTS_WITHOUT_DETECTOR_SQL = f"""
SELECT violation_type, count(*) AS total, 0::BIGINT AS detector_total
FROM {FEED_SQL} GROUP BY ALL"""


def combine_local_time_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's records per UTC hour, treating feed timestamps as Berlin local time."""
    feed_df = prevent_timestamp_reparsing(
        clean(inputs.table(spark, data_dir, RAW_TABLE), zone=FEED_ZONE)
    )
    store_df = inputs.table(spark, data_dir, STORE_TABLE)
    return combining.build_hourly_timeline(
        combining.union_sources(feed_df, store_df, DETECTOR_ZONE)
    )


# In local time, DST runs from 03:00 on the last Sunday of March to 03:00 on the last of October.
COMBINE_LOCAL_TIME_FEED_SQL = f"""
WITH ends AS (
    SELECT *, make_date(year(ts), 3, 31) AS march, make_date(year(ts), 10, 31) AS october
    FROM {COMBINED_SQL} WHERE ts IS NOT NULL),
offsets AS (
    SELECT *, CASE WHEN origin = 'detector' THEN 0
                   WHEN ts >= march - dayofweek(march)::INT + INTERVAL 3 HOUR
                    AND ts < october - dayofweek(october)::INT + INTERVAL 3 HOUR THEN 2
                   ELSE 1 END AS hours_ahead
    FROM ends)
SELECT date_trunc('hour', ts - to_hours(hours_ahead)) AS hour_start,
       count(*) FILTER (origin = 'feed') AS feed_total,
       count(*) FILTER (origin = 'detector') AS detector_total
FROM offsets GROUP BY ALL"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each record's timestamp."""
    return with_calendar(
        inputs.read_combined(spark, data_dir).select("violation_id", "ts")
    )


TIME_FEATURES_SQL = f"""
SELECT violation_id, ts, event_date, hour_of_day, (dayofweek(ts) + 1)::INT AS dow_num,
       strftime(ts, '%a') AS day_short, day_name, month(ts)::INT AS month_num,
       year(ts)::INT AS year_num, hour_window, day_type
FROM {COMBINED_SQL}"""


def source_coverage_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's records per location, normalizing manually entered location names."""
    return reconcile.compute_source_coverage(inputs.read_combined(spark, data_dir))


SOURCE_COVERAGE_BY_LOCATION_SQL = f"""
WITH keyed AS (SELECT *, count(*) OVER (PARTITION BY location) AS uses FROM {COMBINED_SQL})
SELECT {LOCATION_KEY_SQL} AS location_key,
       count(*) FILTER (origin = 'feed') AS feed_total,
       count(*) FILTER (origin = 'detector') AS detector_total,
       count(DISTINCT location) AS spellings,
       first(location ORDER BY uses DESC, location) FILTER (location IS NOT NULL) AS usual_spelling
FROM keyed GROUP BY 1"""


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detector records that likely duplicate a feed record and are double-counted."""
    detector_df = combining.normalize_detector_records(
        inputs.table(spark, data_dir, STORE_TABLE)
    )
    return matching.match_to_feed(detector_df, inputs.read_timed_feed(spark, data_dir))


CROSS_SOURCE_MATCHES_SQL = f"""
SELECT seen.*, count(*) OVER same AS matches, fed.violation_id AS feed_id, fed.ts AS feed_ts
FROM (SELECT DISTINCT violation_id, ts_text::TIMESTAMP AS ts, location, violation_type
      FROM detected_violations) AS seen
JOIN {FEED_SQL} AS fed
  ON fed.location = seen.location
 AND fed.violation_type = CASE seen.violation_type WHEN 'No Helmet' THEN 'No Helmet'
                                                   WHEN 'Red Light Jumping' THEN 'Red Light' END
 AND abs(epoch_us(fed.ts) - epoch_us(seen.ts)) <= 300000000
WINDOW same AS (PARTITION BY seen.violation_id, seen.ts, seen.location, seen.violation_type)
QUALIFY 1 = row_number() OVER (
    same ORDER BY abs(epoch_us(fed.ts) - epoch_us(seen.ts)), fed.ts, fed.violation_id NULLS LAST)"""


def overcount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overcount per violation type caused by duplicates within and across sources."""
    return reconcile.compute_overcount(
        prevent_timestamp_reparsing(inputs.read_combined(spark, data_dir))
    )


OVERCOUNT_BY_TYPE_SQL = f"""
SELECT * REPLACE (coalesce(also_in_feed, 0) AS also_in_feed),
       total - repeats - coalesce(also_in_feed, 0) AS incidents
FROM (SELECT origin, violation_type, count(*) AS total,
             count(violation_id) - count(DISTINCT (violation_id, ts, location))
                                   FILTER (violation_id IS NOT NULL) AS repeats
      FROM {COMBINED_SQL} GROUP BY ALL)
LEFT JOIN (SELECT 'detector' AS origin, violation_type, count(*) AS also_in_feed
           FROM ({CROSS_SOURCE_MATCHES_SQL}) GROUP BY ALL) USING (origin, violation_type)"""
