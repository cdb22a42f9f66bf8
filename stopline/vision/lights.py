"""The color of traffic lights, and the stop line that a red one sets.

Pixels are most of the data. Only the lights are hashed in the join, so pixels are never sorted or
broadcast, and they are dropped as soon as the lights' center pixels have been read. Where the
lights are too many to broadcast, a picture without one loses its pixels before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    create_map,
    lit,
    struct,
    when,
)

from stopline.functions import pixels
from stopline.functions.geometry import center_y
from stopline.functions.labels import CAR, MOTORCYCLE, TRAFFIC_LIGHT, capitalized
from stopline.operators.hints import (
    flag_possible_matches,
    is_broadcastable,
    with_join_hint,
)
from stopline.vision.boxes import (
    CONFIDENCE_THRESHOLD,
    to_boxes,
    has_class,
    filter_by_class,
)
from stopline.vision.crowds.packs import in_first_chunk, join_by_chunk

VEHICLE_CLASSES = (MOTORCYCLE, CAR)
SAMPLE_COLUMNS = ("pixel_x", "pixel_y", "red", "green", "blue", "is_red")


def light_colors(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return each light in a readable image, with its center pixel and the image's captured_at."""
    sampled = _join_light_samples(
        images.filter(pixels.is_valid_image()), detections, threshold, "inner"
    )
    return sampled.select("image_id", "box.det_index", *SAMPLE_COLUMNS, "captured_at")


def find_first_red_lights(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the first red light by det_index and the red light count for each image that has one."""
    red_lights = _join_light_samples(images, detections, threshold, "inner").filter(
        "is_red"
    )
    return (
        red_lights.groupBy("image_id")
        .agg(F.min(_light_struct()).alias("light"), count("*").alias("red_lights"))
        .select("image_id", "light.*", "red_lights")
    )


def extract_image_features(
    images: DataFrame, detections: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return the per-image features that the rules need, without pixel data.

    The features are captured_at, location, readable and `lights`, a map from each threshold to the
    first red light that meets it, or null if none does.
    """
    map_entries = []
    for threshold in thresholds:
        is_confident_red = col("is_red") & (col("box.conf") >= threshold)
        map_entries += [
            lit(float(threshold)),
            F.min(when(is_confident_red, _light_struct())),
        ]
    metadata_aggs = [
        F.min(name).alias(name) for name in ("captured_at", "location", "readable")
    ]
    return (
        _join_light_samples(images, detections, min(thresholds), "left")
        .groupBy("image_id")
        .agg(*metadata_aggs, create_map(*map_entries).alias("lights"))
    )


def jumps_light() -> Column:
    """Return whether `box` is a vehicle whose bottom edge is past the stop line of `light`."""
    return has_class(col("box"), *VEHICLE_CLASSES) & (
        col("box.y2") > col("light.light_y")
    )


def find_red_light_jumpers(
    images: DataFrame, detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return vehicles past their image's red light, with the light index and overshoot as evidence."""
    lights = find_first_red_lights(images, detections, threshold)
    lights = lights.select("image_id", struct("det_index", "light_y").alias("light"))
    vehicles = filter_by_class(
        to_boxes(detections, threshold), *VEHICLE_CLASSES
    ).distinct()
    return (
        vehicles.join(lights.hint("shuffle_hash"), "image_id")
        .filter(jumps_light())
        .select(
            "image_id",
            "box.det_index",
            capitalized(col("box.label")).alias("vehicle_type"),
            "box.conf",
            col("light.det_index").alias("light_index"),
            (col("box.y2") - col("light.light_y")).alias("overshoot"),
        )
    )


def _join_light_samples(
    images: DataFrame, detections: DataFrame, threshold: float, how: str
) -> DataFrame:
    """Join images to their deduplicated lights, replacing the pixel data with each light's color."""
    lights = filter_by_class(to_boxes(detections, threshold), TRAFFIC_LIGHT)
    lights = lights.withColumn("box", col("box").dropFields("label", "object_class"))
    first_chunk_count, overflow_count = lights.agg(
        count_if(in_first_chunk()), count_if(~in_first_chunk())
    ).first()
    images = images.withColumn("readable", pixels.is_valid_image())
    if is_broadcastable(first_chunk_count + overflow_count):
        return _with_light_colors(
            images.join(broadcast(lights.distinct()), "image_id", how)
        )

    images = flag_possible_matches(images, lights, "image_id", "lit")
    images = images.withColumn("pixels", when(col("lit"), col("pixels"))).drop("lit")
    first_chunk_lights = with_join_hint(
        lights.filter(in_first_chunk()).distinct(), first_chunk_count
    )
    sampled = _with_light_colors(images.join(first_chunk_lights, "image_id", how))
    if overflow_count:
        overflow_lights = lights.filter(~in_first_chunk()).distinct()
        sampled = sampled.unionByName(
            _with_light_colors(join_by_chunk(overflow_lights, images))
        )
    return sampled


def _with_light_colors(images_with_lights: DataFrame) -> DataFrame:
    box = col("box")
    center_cols = {
        "pixel_x": pixels.center_pixel(box.x1, box.x2, col("width")),
        "pixel_y": pixels.center_pixel(box.y1, box.y2, col("height")),
    }
    color = pixels.color_at(col("pixel_x"), col("pixel_y"))
    return (
        images_with_lights.withColumns(center_cols)
        .withColumn("color", when(col("readable") & box.isNotNull(), color))
        .withColumns(pixels.split_color(col("color")))
        .withColumn("is_red", pixels.is_red(col("red"), col("green"), col("blue")))
        .drop("pixels")
    )


def _light_struct() -> Column:
    """Build a light struct that sorts by det_index."""
    return struct("box.det_index", "box.conf", center_y(col("box")).alias("light_y"))
