"""Filter and convert object detections into the bounding boxes used by the rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct

from stopline.functions import geometry
from stopline.functions.labels import object_class

# Detections below this confidence are ignored.
CONFIDENCE_THRESHOLD = 0.35


def filter_by_confidence(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the detections with confidence at or above `threshold`."""
    return detections.filter(col("conf") >= threshold)


def to_boxes(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return image_id and a `box` struct for each detection that meets `threshold`.

    Duplicate rows are left for the next aggregation to remove, which saves the shuffle of
    deduplicating them here.
    """
    class_col = object_class(col("label")).alias("object_class")
    box = struct("det_index", class_col, "label", "conf", *geometry.CORNERS)
    return filter_by_confidence(detections, threshold).select(
        "image_id", box.alias("box")
    )


def has_class(box: Column, *classes: str) -> Column:
    """Return whether the box belongs to one of the given object classes."""
    return box.object_class.isin(*classes)


def filter_by_class(boxes: DataFrame, *classes: str) -> DataFrame:
    """Return the boxes of the given object classes."""
    return boxes.filter(has_class(col("box"), *classes))


def explode_thresholds(df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Repeat each row once per confidence threshold, adding a `threshold` column."""
    return df.withColumn(
        "threshold", explode(lit([float(value) for value in thresholds]))
    )


def classify(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Deduplicate confident detections and return their class, center, area and rounded corners."""
    box = col("box")
    deduplicated = (
        filter_by_confidence(detections, threshold).drop("detected_at").distinct()
    )
    return to_boxes(deduplicated, threshold).select(
        "image_id",
        "box.det_index",
        "box.object_class",
        geometry.center_x(box).alias("center_x"),
        geometry.center_y(box).alias("center_y"),
        geometry.area(box).alias("area"),
        *geometry.round_corners_to_pixels(box),
    )
