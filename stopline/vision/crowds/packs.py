"""Skew handling for images with very many boxes.

Rows with the same image_id and det_index are duplicates. Chunking an image's boxes by det_index
therefore bounds the distinct boxes per chunk, and only images with a second chunk can be skewed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stopline.functions.numbers import floor_div
from stopline.operators.hints import with_join_hint
from stopline.sources.workspace import materialize

# Maximum number of boxes collected into a single row.
MAX_CHUNK_SIZE = 1000

Transform = Callable[[DataFrame], DataFrame]


def in_first_chunk(chunk_size: int = MAX_CHUNK_SIZE) -> Column:
    """Return whether `box` is among the first `chunk_size` detections of its image."""
    return col("box.det_index").between(0, chunk_size - 1)


def apply_with_skew_split(
    boxes: DataFrame,
    regular_fn: Transform,
    skewed_fn: Transform,
    chunk_size: int = MAX_CHUNK_SIZE,
) -> DataFrame:
    """Apply `regular_fn` to images whose boxes fit in one chunk, and `skewed_fn` to the rest.

    The initial skew check needs no shuffle, and Parquet statistics answer it when there is no skew.
    `skewed_fn` receives deduplicated boxes and is left out of the plan if no image is skewed.
    """
    candidate_ids = boxes.filter(~in_first_chunk(chunk_size)).select("image_id")
    if candidate_ids.isEmpty():
        return regular_fn(boxes)
    candidate_boxes = boxes.join(
        with_join_hint(candidate_ids.distinct()), "image_id", "left_semi"
    )
    box_counts = candidate_boxes.groupBy("image_id").count()
    skewed_ids = materialize(
        box_counts.filter(col("count") > chunk_size).select("image_id")
    )
    if skewed_ids.isEmpty():
        return regular_fn(boxes)
    skewed_ids = with_join_hint(skewed_ids)
    skewed_boxes = materialize(
        boxes.join(skewed_ids, "image_id", "left_semi").distinct()
    )
    return regular_fn(boxes.join(skewed_ids, "image_id", "left_anti")).unionByName(
        skewed_fn(skewed_boxes)
    )


def join_by_chunk(boxes: DataFrame, images: DataFrame) -> DataFrame:
    """Join each box to its image row, salting the join key by chunk to avoid hot keys."""
    boxes = materialize(
        boxes.withColumn("pack", floor_div(col("box.det_index"), MAX_CHUNK_SIZE))
    )
    salted_images = images.join(
        with_join_hint(boxes.select("image_id", "pack").distinct()), "image_id"
    )
    return salted_images.join(boxes.hint("shuffle_hash"), ["image_id", "pack"]).drop(
        "pack"
    )
