"""Approximate and ML queries. Tests check error bounds rather than exact results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.learning import forecast, patrols, red_light, severity
from stopline.operators import sketches
from stopline.operators.cleaning import filter_valid_types, parse_timestamps
from stopline.plans import inputs
from stopline.schemas import RECORD
from stopline.vision.lights import light_colors
from stopline.vision.monitoring import confidence_quantiles

# Train/test split dates: each model trains on data before its cutoff.
FORECAST_FROM = date(2025, 3, 18)
SEVERITY_HELD_OUT_FROM = date(2025, 3, 1)
LIGHTS_HELD_OUT_FROM = date(2025, 2, 1)


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations per violation type without counting every location."""
    return sketches.find_heavy_hitter_locations(inputs.read_combined(spark, data_dir))


def approx_distinct_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct violations and locations per period."""
    return sketches.estimate_distinct_by_period(inputs.read_timed_feed(spark, data_dir))


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between event time and arrival time for each location."""
    return sketches.estimate_reporting_delays(inputs.read_timed_feed(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate detector confidence quantiles by label and month."""
    return confidence_quantiles(inputs.table(spark, data_dir, inputs.DETECTIONS_TABLE))


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations by daily profile into four groups that can each share a patrol schedule."""
    return patrols.cluster_daily_profiles(inputs.read_timed_feed(spark, data_dir))


def place_patrol_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinates for twelve patrol bases close to where violations occur."""
    return patrols.locate_patrol_bases(inputs.read_map_points(spark, data_dir))


def forecast_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts per location for the last two weeks of data."""
    return forecast.forecast_daily_counts(
        inputs.read_timed_feed(spark, data_dir), FORECAST_FROM
    )


def predict_missing_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity for records that are missing it or fall in the holdout period."""
    unfilled_df = parse_timestamps(
        filter_valid_types(inputs.table(spark, data_dir, inputs.RAW_TABLE))
    )
    predictions_df = severity.predict_severity(unfilled_df, SEVERITY_HELD_OUT_FROM)
    return predictions_df.select(*RECORD.names, "predicted_severity")


def learn_red_light_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify lights as red using both fixed thresholds and a model trained on review labels."""
    lights_df = light_colors(*inputs.read_images_and_detections(spark, data_dir))
    reviews_df = inputs.table(spark, data_dir, inputs.REVIEWS_TABLE)
    return red_light.predict_red(lights_df, reviews_df, LIGHTS_HELD_OUT_FROM)
