"""Rules that derive traffic violations from an image's bounding boxes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    left,
    lit,
    md5,
    struct,
    when,
)

from stopline.functions.geometry import round_corners_to_pixels
from stopline.functions.labels import capitalized
from stopline.vision.boxes import CONFIDENCE_THRESHOLD, to_boxes
from stopline.vision.crowds.packs import apply_with_skew_split, join_by_chunk
from stopline.vision.lights import jumps_light, extract_image_features
from stopline.vision.riding import (
    carries_too_many,
    compute_crowded_metrics,
    compute_packed_metrics,
    rides_without_helmet,
)


@dataclass(frozen=True)
class Rule:
    """A violation predicate and its output fields. If vehicle_type is None, the box label is used."""

    name: str
    is_broken: Callable[[], Column]
    min_confidence: float
    violation_type: str
    vehicle_type: str | None
    severity: int
    caption: str

    def fires(self) -> Column:
        """Return whether a rule input row violates this rule and meets its minimum confidence."""
        return self.is_broken() & (col("box.conf") >= self.min_confidence)


RULES = (
    Rule(
        "no_helmet",
        rides_without_helmet,
        0.35,
        "No Helmet",
        "Motorbike",
        3,
        "No Helmet",
    ),
    Rule(
        "triple_riding",
        carries_too_many,
        0.3,
        "Triple Riding",
        "Motorbike",
        4,
        "Triple Riding",
    ),
    Rule(
        "red_light_jump",
        jumps_light,
        0.25,
        "Red Light Jumping",
        None,
        5,
        "Red Light Jump",
    ),
)
RED_LIGHT_CAPTION = "Traffic Light (Red)"
ID_DIGITS = 8


def find_violations(
    images: DataFrame,
    detections: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    source: str | None = None,
) -> DataFrame:
    """Return one violation record per image, rule and triggering box.

    The timestamp and location come from the image, and the ID is a hash of the image, rule and box,
    so reruns and task retries are idempotent. `source` is also hashed, to namespace images whose
    IDs are assigned independently of the cameras'.
    """
    image_features = extract_image_features(images, detections, [threshold])
    natural_key = concat_ws("|", lit(source), "image_id", "rule_name", "box.det_index")
    return apply_rules(
        build_rule_inputs(image_features, detections, [threshold])
    ).select(
        "image_id",
        "rule_name",
        "box.det_index",
        left(md5(natural_key), lit(ID_DIGITS)).alias("violation_id"),
        col("captured_at").alias("ts"),
        "location",
        "violation_type",
        "vehicle_type",
        "severity",
        col("box.conf").alias("confidence"),
    )


def find_annotations(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return captioned boxes, rounded to whole pixels, for each image's violations and red light."""
    is_first_red_light = col("box.det_index") == col("light.det_index")
    captions = [when(rule.fires(), rule.caption) for rule in RULES]
    captions.append(when(is_first_red_light, RED_LIGHT_CAPTION))
    rule_inputs = build_rule_inputs(
        extract_image_features(images, detections, [threshold]), detections, [threshold]
    )
    return rule_inputs.select(
        "image_id",
        "box.det_index",
        explode(array(*captions)).alias("annotation"),
        *round_corners_to_pixels(col("box")),
        "box.conf",
    ).filter(col("annotation").isNotNull())


def build_rule_inputs(
    image_features: DataFrame, detections: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Inner join each box's riding metrics to its image features and red `light`, per threshold."""

    def process_regular(boxes: DataFrame) -> DataFrame:
        """Both sides are already partitioned by image_id, so this join needs no shuffle."""
        return compute_packed_metrics(boxes, thresholds).join(
            image_features.hint("shuffle_hash"), "image_id"
        )

    def process_skewed(boxes: DataFrame) -> DataFrame:
        return join_by_chunk(compute_crowded_metrics(boxes, thresholds), image_features)

    rule_inputs = apply_with_skew_split(
        to_boxes(detections, min(thresholds)), process_regular, process_skewed
    )
    return rule_inputs.withColumn("light", col("lights")[col("threshold")]).drop(
        "lights"
    )


def apply_rules(rule_inputs: DataFrame) -> DataFrame:
    """Return one row per input row and violated rule, with that rule's output fields."""
    violation_structs = [when(rule.fires(), _violation_struct(rule)) for rule in RULES]
    return rule_inputs.select("*", inline(array(*violation_structs))).filter(
        col("rule_name").isNotNull()
    )


def _violation_struct(rule: Rule) -> Column:
    vehicle_type = (
        lit(rule.vehicle_type) if rule.vehicle_type else capitalized(col("box.label"))
    )
    return struct(
        lit(rule.name).alias("rule_name"),
        lit(rule.violation_type).alias("violation_type"),
        vehicle_type.alias("vehicle_type"),
        lit(rule.severity).alias("severity"),
    )
