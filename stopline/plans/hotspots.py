"""Queries that identify and rank violation hotspots."""

from pyspark.sql import DataFrame, SparkSession

from stopline.operators import hotspots as operators
from stopline.plans import inputs
from stopline.plans.inputs import COMBINED_SQL, TIMED_FEED_SQL

LOCATION_TOTALS_SQL = (
    f"(SELECT location, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL)"
)


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locations with more violations than the average location, ranked."""
    return operators.rank_hotspots(inputs.read_timed_feed(spark, data_dir))


HOTSPOTS_SQL = f"""
SELECT *, avg(total) OVER () AS mean_total, (sum(total) OVER ())::BIGINT AS grand_total,
       total / sum(total) OVER () AS total_share, rank() OVER (ORDER BY total DESC) AS hotspot_rank
FROM {LOCATION_TOTALS_SQL} QUALIFY total > mean_total"""


def mean_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean violation count per location, which a hotspot must exceed."""
    return operators.compute_mean_totals(
        operators.count_per_location(inputs.read_timed_feed(spark, data_dir))
    )


MEAN_PER_LOCATION_SQL = f"SELECT avg(total) AS mean_total FROM {LOCATION_TOTALS_SQL}"


def hotspots_by_type_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots by violation type, day type and hour window to help target enforcement."""
    return operators.find_hotspots_by_segment(inputs.read_timed_feed(spark, data_dir))


HOTSPOTS_BY_TYPE_AND_TIME_SQL = f"""
SELECT *, avg(total) OVER (PARTITION BY violation_type, day_type, hour_window) AS mean_total
FROM (SELECT violation_type, day_type, hour_window, location, count(*) AS total
      FROM {TIMED_FEED_SQL} GROUP BY ALL)
QUALIFY total > mean_total"""


def hotspot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hotspot's top type and vehicle, peak window, weekend share and severity."""
    return operators.describe_hotspots(inputs.read_timed_feed(spark, data_dir))


HOTSPOT_PROFILES_SQL = f"""
WITH tallied AS (
    SELECT *, count(*) OVER (PARTITION BY location, violation_type) AS of_type,
           count(vehicle_type) OVER (PARTITION BY location, vehicle_type) AS of_vehicle,
           count(*) OVER (PARTITION BY location, hour_window) AS of_window
    FROM {TIMED_FEED_SQL})
SELECT location, count(*) AS total,
       first(violation_type ORDER BY of_type DESC, violation_type) AS top_type,
       first(vehicle_type ORDER BY of_vehicle DESC, vehicle_type) AS top_vehicle,
       first(hour_window ORDER BY of_window DESC, hour_window) AS peak_window,
       avg((day_type = 'Weekend')::INT) AS weekend_share,
       avg(severity) FILTER (severity BETWEEN 1 AND 5) AS mean_severity
FROM tallied GROUP BY location HAVING total > ({MEAN_PER_LOCATION_SQL})"""


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hotspot threshold per week to distinguish persistent from transient hotspots."""
    return operators.compute_weekly_persistence(inputs.read_timed_feed(spark, data_dir))


HOTSPOT_PERSISTENCE_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT * FROM (SELECT date_trunc('week', ts)::DATE AS week, location, count(*) AS total
                   FROM {TIMED_FEED_SQL} GROUP BY ALL)
    QUALIFY total > avg(total) OVER (PARTITION BY week)),
streaks AS (
    SELECT location, week, 1::BIGINT AS weeks FROM hot
    UNION ALL
    SELECT hot.location, hot.week, weeks + 1
    FROM streaks
    JOIN hot ON hot.location IS NOT DISTINCT FROM streaks.location AND hot.week = streaks.week + 7)
SELECT location, count(DISTINCT week) AS hot_weeks, min(week) AS first_week, max(week) AS last_week,
       max(weeks) AS longest_streak
FROM streaks GROUP BY ALL"""


def hotspot_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a priority tier to each location. Locations in tier 1 or higher are hotspots."""
    return operators.assign_priority_tiers(inputs.read_timed_feed(spark, data_dir))


HOTSPOT_TIERS_SQL = f"""
WITH RECURSIVE in_play AS (
    SELECT *, 0 AS tier FROM {LOCATION_TOTALS_SQL}
    UNION ALL
    SELECT location, total, tier + 1 FROM in_play QUALIFY total > avg(total) OVER ())
SELECT location, total, max(tier) AS tier FROM in_play GROUP BY ALL"""


def severity_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by total severity and by violation count across both sources."""
    return operators.rank_by_risk(inputs.read_combined(spark, data_dir))


SEVERITY_RISK_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY risk_score DESC) AS risk_rank,
       rank() OVER (ORDER BY total DESC) AS count_rank,
       sum(risk_score) OVER (ORDER BY risk_score DESC) / sum(risk_score) OVER () AS cumulative_share
FROM (SELECT location, count(*) AS total, sum(severity)::BIGINT AS risk_score,
             avg(severity) AS mean_severity
      FROM {COMBINED_SQL} WHERE severity BETWEEN 1 AND 5 AND location IS NOT NULL GROUP BY ALL)"""
