"""Match riders to motorcycles and measure each person's helmet overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from stopline.functions.geometry import covered_fraction, contains_center, area_fraction
from stopline.functions.labels import HELMET, MOTORCYCLE, PERSON
from stopline.vision.boxes import (
    CONFIDENCE_THRESHOLD,
    to_boxes,
    has_class,
    filter_by_class,
    explode_thresholds,
)
from stopline.vision.crowds.counting import count_containment
from stopline.vision.crowds.covering import find_largest_overlaps
from stopline.vision.crowds.packs import MAX_CHUNK_SIZE, apply_with_skew_split

# Fraction of a rider's box that helmet overlap must exceed, and minimum riders for triple riding.
HELMET_OVERLAP_RATIO = 0.02
TRIPLE_RIDING_MIN_RIDERS = 3


def compute_riding_metrics(
    boxes: DataFrame, thresholds: Sequence[float], chunk_size: int = MAX_CHUNK_SIZE
) -> DataFrame:
    """Compute riding metrics per image_id, threshold and distinct box that meets the threshold.

    A person rides a motorcycle when their center lies inside its box. `partners` counts motorcycles
    per person, or riders per motorcycle. `helmet_overlap` is the largest fraction of a person's box
    covered by a single helmet. Both are 0 where they don't apply.
    """
    return apply_with_skew_split(
        boxes,
        lambda regular_boxes: compute_packed_metrics(regular_boxes, thresholds),
        lambda skewed_boxes: compute_crowded_metrics(skewed_boxes, thresholds),
        chunk_size,
    )


def is_rider() -> Column:
    """Return whether a riding metrics row is a person on a motorcycle."""
    return has_class(col("box"), PERSON) & (col("partners") > 0)


def rides_without_helmet() -> Column:
    """Return whether a riding metrics row is a rider without a helmet."""
    return is_rider() & (col("helmet_overlap") <= HELMET_OVERLAP_RATIO)


def carries_too_many() -> Column:
    """Return whether a riding metrics row is a motorcycle with too many riders."""
    return has_class(col("box"), MOTORCYCLE) & (
        col("partners") >= TRIPLE_RIDING_MIN_RIDERS
    )


def check_helmets(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return one row per rider, with their motorcycle count and a no_helmet flag."""
    boxes = filter_by_class(to_boxes(detections, threshold), PERSON, MOTORCYCLE, HELMET)
    riders = compute_riding_metrics(boxes, [threshold]).filter(is_rider())
    return riders.select(
        "image_id",
        "box.det_index",
        "box.conf",
        col("partners").alias("motorcycles"),
        "helmet_overlap",
        rides_without_helmet().alias("no_helmet"),
    )


def count_riders_per_motorcycle(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the rider count per motorcycle. A person inside two motorcycle boxes counts for both."""
    boxes = filter_by_class(to_boxes(detections, threshold), PERSON, MOTORCYCLE)
    return filter_by_class(
        compute_riding_metrics(boxes, [threshold]), MOTORCYCLE
    ).select(
        "image_id",
        "box.det_index",
        "box.conf",
        col("partners").alias("riders"),
        carries_too_many().alias("is_triple_riding"),
    )


def compute_packed_metrics(boxes: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute riding metrics in one shuffle, for images whose boxes fit in a single array column."""

    def select_class(object_class: str) -> Column:
        return F.filter("boxes", lambda box: has_class(box, object_class))

    def compute_box_metrics(box: Column) -> Column:
        motorcycle_count = size(
            F.filter(MOTORCYCLE, lambda other: contains_center(other, box))
        )
        rider_count = size(F.filter(PERSON, lambda other: contains_center(box, other)))
        match_count = when(has_class(box, PERSON), motorcycle_count).when(
            has_class(box, MOTORCYCLE), rider_count
        )
        max_overlap = array_max(
            transform(HELMET, lambda other: covered_fraction(box, other))
        )
        return struct(
            box.alias("box"),
            match_count.otherwise(0).cast("long").alias("partners"),
            coalesce(when(has_class(box, PERSON), max_overlap), lit(0.0)).alias(
                "helmet_overlap"
            ),
        )

    boxes_by_image = boxes.groupBy("image_id").agg(collect_set("box").alias("boxes"))
    return (
        explode_thresholds(boxes_by_image, thresholds)
        .withColumn(
            "boxes", F.filter("boxes", lambda box: box.conf >= col("threshold"))
        )
        .withColumns(
            {
                object_class: select_class(object_class)
                for object_class in (PERSON, MOTORCYCLE, HELMET)
            }
        )
        .select(
            "image_id", "threshold", inline(transform("boxes", compute_box_metrics))
        )
    )


def compute_crowded_metrics(boxes: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute riding metrics for skewed images with any number of deduplicated boxes."""
    group_keys = ["image_id", "threshold"]
    box = col("box")
    boxes = explode_thresholds(boxes, thresholds).filter(box.conf >= col("threshold"))
    persons = filter_by_class(boxes, PERSON)
    match_counts = count_containment(
        persons, filter_by_class(boxes, MOTORCYCLE), group_keys
    )
    overlaps = find_largest_overlaps(
        persons, filter_by_class(boxes, HELMET), group_keys
    )
    return (
        boxes.withColumn("det_index", box.det_index)
        .join(match_counts, [*group_keys, "det_index"], "left")
        .join(overlaps, [*group_keys, "det_index"], "left")
        .fillna({"partners": 0, "shared": 0.0})
        .select(
            *group_keys,
            "box",
            "partners",
            area_fraction(box, col("shared")).alias("helmet_overlap")
        )
    )
