"""Monitoring reports for the cameras and the detector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, lower, to_date

from stopline.functions.dates import period_start
from stopline.operators.sketches import quantile_columns
from stopline.sources.workspace import materialize
from stopline.vision.boxes import CONFIDENCE_THRESHOLD
from stopline.vision.lights import extract_image_features
from stopline.vision.riding import check_helmets
from stopline.vision.rules import RULES, apply_rules, build_rule_inputs

SWEEP_PERCENTS = (10, 25, 35, 50, 75)
CONFIDENCE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def helmet_compliance(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compute the fraction of riders wearing a helmet per location and month. Reads no pixel data."""
    rider_counts = (
        check_helmets(detections, threshold)
        .groupBy("image_id")
        .agg(count("*").alias("riders"), count_if("no_helmet").alias("without_helmet"))
    )
    riders = F.sum("riders")
    without_helmet = F.sum("without_helmet")
    return (
        rider_counts.join(
            images.select("image_id", "location", "captured_at"), "image_id"
        )
        .groupBy("location", period_start("captured_at", "month").alias("month_start"))
        .agg(
            count("*").alias("images"),
            riders.alias("riders"),
            without_helmet.alias("without_helmet"),
            ((riders - without_helmet) / riders).alias("compliance"),
        )
    )


def sweep_thresholds(
    images: DataFrame, detections: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Count violations per rule at each threshold. All thresholds share one pass and shuffle."""
    thresholds = [percent / 100 for percent in percents]
    rule_inputs = build_rule_inputs(
        extract_image_features(images, detections, thresholds), detections, thresholds
    )
    threshold_pct = F.round(col("threshold") * 100).cast("int").alias("threshold_pct")
    violation_counts = (
        apply_rules(rule_inputs).groupBy("image_id", threshold_pct, "rule_name").count()
    )
    zero_counts = (
        images.sparkSession.range(1, numPartitions=1)
        .select(
            explode(lit(list(percents))).alias("threshold_pct"), lit(0).alias("count")
        )
        .withColumn("rule_name", explode(lit([rule.name for rule in RULES])))
    )
    return (
        violation_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("threshold_pct", "rule_name")
        .agg(F.sum("count").alias("violations"), count("image_id").alias("images"))
    )


def daily_detection_stats(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count images, unreadable and empty images, detections and violations per day and location."""
    image_features = materialize(
        extract_image_features(images, detections, [threshold])
    )
    violation_count = sum(count_if(rule.fires()) for rule in RULES)
    per_image_counts = (
        build_rule_inputs(image_features, detections, [threshold])
        .groupBy("image_id")
        .agg(count("*").alias("detections"), violation_count.alias("violations"))
    )
    return (
        image_features.join(per_image_counts, "image_id", "left")
        .fillna({"detections": 0, "violations": 0})
        .groupBy(to_date("captured_at").alias("capture_date"), "location")
        .agg(
            count("*").alias("images"),
            count_if(~col("readable")).alias("unreadable_images"),
            F.sum("detections").alias("detections"),
            count_if(col("detections") == 0).alias("empty_images"),
            F.sum("violations").alias("violations"),
            count_if(col("violations") > 0).alias("violating_images"),
        )
    )


def confidence_quantiles(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compute confidence quantiles per label and month to monitor detector drift."""
    month = period_start("detected_at", "month").alias("month_start")
    deduplicated = detections.select(
        "image_id", "det_index", "label", "conf", month
    ).distinct()
    return deduplicated.groupBy(lower("label").alias("label"), "month_start").agg(
        count("*").alias("detections"),
        count_if(col("conf") < threshold).alias("below_threshold"),
        *quantile_columns(col("conf"), CONFIDENCE_QUANTILES),
    )
