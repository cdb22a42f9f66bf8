"""Queries for time trends in violations and the factors associated with them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.operators import patterns, trends
from stopline.plans import inputs
from stopline.plans.inputs import COMBINED_SQL, TIMED_FEED_SQL

# Four weeks after the data starts: the first date with a full baseline window.
FIRST_SPIKE_DAY = date(2024, 10, 29)


def peak_windows_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each violation type's peak weekday and weekend time windows, with their share and lift."""
    return trends.find_peak_windows(inputs.read_timed_feed(spark, data_dir))


PEAK_WINDOWS_BY_TYPE_SQL = f"""
SELECT violation_type, day_type,
       count(*) OVER (PARTITION BY violation_type, day_type) AS total,
       hour_window AS peak_window, peak_total, peak_total / total AS peak_share,
       peak_share / (count(*) OVER (PARTITION BY day_type, hour_window)
                     / count(*) OVER (PARTITION BY day_type)) AS lift
FROM (SELECT *, count(*) OVER (PARTITION BY violation_type, day_type, hour_window) AS peak_total
      FROM {TIMED_FEED_SQL})
QUALIFY row_number() OVER (
    PARTITION BY violation_type, day_type ORDER BY peak_total DESC, hour_window) = 1"""


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month trend for each violation type across both sources."""
    return trends.compute_monthly_trend(inputs.read_timed_combined(spark, data_dir))


MONTHLY_TYPE_TREND_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', ts) AS start, violation_type, count(*) AS total
    FROM {COMBINED_SQL} WHERE ts IS NOT NULL GROUP BY ALL)
SELECT year(now.start)::INT AS year_num, month(now.start)::INT AS month_num, now.violation_type,
       now.total, now.total / sum(now.total) OVER (PARTITION BY now.start) AS month_share,
       coalesce(earlier.total, 0) AS previous_total,
       (now.total - earlier.total) / earlier.total AS growth
FROM months AS now
LEFT JOIN months AS earlier
  ON earlier.violation_type = now.violation_type AND earlier.start = now.start - INTERVAL 1 MONTH"""


def location_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a location's violation count spiked above its trailing four-week baseline."""
    return trends.find_spike_days(
        inputs.read_timed_feed(spark, data_dir), FIRST_SPIKE_DAY
    )


LOCATION_SPIKE_DAYS_SQL = f"""
WITH days AS (
    SELECT location, event_date, count(*) AS total
    FROM {TIMED_FEED_SQL} WHERE location IS NOT NULL GROUP BY ALL),
history AS (
    SELECT today.* EXCLUDE (back), coalesce(earlier.total, 0) AS past
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM days
          WHERE total >= 10 AND event_date >= DATE '{FIRST_SPIKE_DAY}') AS today
    LEFT JOIN days AS earlier
      ON earlier.location = today.location AND earlier.event_date = today.event_date - back)
SELECT location, event_date, total, avg(past) AS baseline_mean, stddev_pop(past) AS baseline_sd
FROM history GROUP BY ALL HAVING total > baseline_mean + 3 * baseline_sd + 1e-9"""


def vehicle_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up both sources by type, vehicle and severity, with subtotals and a grand total."""
    return patterns.build_vehicle_rollup(inputs.read_combined(spark, data_dir))


VEHICLE_SEVERITY_ROLLUP_SQL = f"""
SELECT (3 - grouping(violation_type) - grouping(vehicle_type) - grouping(severity))::INT AS depth,
       violation_type, vehicle_type, severity,
       count(*) AS total, count(DISTINCT location) AS locations
FROM {COMBINED_SQL} GROUP BY ROLLUP (violation_type, vehicle_type, severity) HAVING total > 0"""


def violation_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-lift association rules linking location, vehicle and time to a violation type."""
    return patterns.mine_association_rules(inputs.read_timed_feed(spark, data_dir))


VIOLATION_PATTERN_RULES_SQL = f"""
WITH rules AS (
    SELECT location, vehicle_type, day_type, hour_window, violation_type, count(*) AS support
    FROM {TIMED_FEED_SQL}
    GROUP BY violation_type, CUBE (location, vehicle_type, day_type, hour_window)
    HAVING (location IS NOT NULL OR grouping(location) = 1)
       AND (vehicle_type IS NOT NULL OR grouping(vehicle_type) = 1)),
based AS (
    SELECT *, sum(support) OVER (PARTITION BY location, vehicle_type, day_type, hour_window)
               AS matching,
           max(support) OVER (PARTITION BY violation_type) AS of_type,
           (SELECT count(*) FROM {TIMED_FEED_SQL}) AS everything
    FROM rules)
SELECT * EXCLUDE (matching, of_type, everything), support / matching AS confidence,
       support / matching / (of_type / everything) AS lift
FROM based WHERE support >= 20 AND 2 * support * everything >= 3 * matching * of_type"""
