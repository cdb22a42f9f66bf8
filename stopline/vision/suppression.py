"""Non-maximum suppression (NMS) of duplicate bounding boxes around the same object.

Within each image and class, boxes are ranked by descending confidence, then by det_index. A box is
kept unless its IoU with a higher-ranked kept box exceeds 0.5.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    concat,
    exists,
    get,
    inline,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from stopline.functions.geometry import iou_exceeds_half
from stopline.functions.labels import CAR, MOTORCYCLE, PERSON
from stopline.functions.numbers import floor_div
from stopline.operators.hints import with_join_hint
from stopline.operators.ranking import with_row_index
from stopline.sources.workspace import materialize
from stopline.vision.boxes import CONFIDENCE_THRESHOLD, to_boxes, filter_by_class
from stopline.vision.crowds.grid import join_overlapping_boxes
from stopline.vision.crowds.packs import MAX_CHUNK_SIZE, apply_with_skew_split

GROUP_KEYS = ["image_id", "object_class"]
# In a skewed group, each wave (batch of blocks) grows the number of processed boxes by this factor.
WAVE_GROWTH_FACTOR = 8


def suppress_duplicates(
    detections: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    pack_limit: int = MAX_CHUNK_SIZE,
) -> DataFrame:
    """Return whether each person or vehicle box is kept and, if not, which box suppresses it."""
    boxes = filter_by_class(to_boxes(detections, threshold), PERSON, MOTORCYCLE, CAR)
    return find_suppressors(boxes, pack_limit).select(
        "image_id",
        "box.det_index",
        "box.object_class",
        col("suppressed_by").isNull().alias("kept"),
        "suppressed_by",
    )


def drop_suppressed_detections(
    detections: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Remove suppressed person and vehicle boxes, leaving all other detections unchanged."""
    join_keys = ["image_id", "det_index"]
    suppressed = (
        suppress_duplicates(detections, threshold)
        .filter(~col("kept"))
        .select(*join_keys)
    )
    return detections.join(
        with_join_hint(materialize(suppressed)), join_keys, "left_anti"
    )


def find_suppressors(boxes: DataFrame, pack_limit: int = MAX_CHUNK_SIZE) -> DataFrame:
    """Return each distinct box with suppressed_by: its top-ranked suppressor, or null if kept."""
    return apply_with_skew_split(
        boxes.withColumn("object_class", col("box.object_class")),
        lambda regular_boxes: _suppress_within_groups(regular_boxes, GROUP_KEYS),
        lambda skewed_boxes: _suppress_in_waves(skewed_boxes, pack_limit),
        pack_limit,
    ).drop("object_class")


def _suppress_within_groups(boxes: DataFrame, keys: list[str]) -> DataFrame:
    """Run NMS independently for each group of `keys`. Each group must fit in a single row."""
    boxes_with_priority = collect_set(struct(_priority_key(col("box")), "box"))
    groups = boxes.groupBy(*keys).agg(
        sort_array(boxes_with_priority)["box"].alias("boxes")
    )

    def append_if_unsuppressed(kept: Column, box: Column) -> Column:
        is_suppressed = exists(kept, lambda kept_box: iou_exceeds_half(kept_box, box))
        return when(is_suppressed, kept).otherwise(concat(kept, array(box)))

    def with_first_match(box: Column) -> Column:
        """Pair a box with the first kept box above the IoU limit. A kept box matches only itself."""
        first_match = get(
            F.filter("kept", lambda kept_box: iou_exceeds_half(kept_box, box)), 0
        )
        return struct(box.alias("box"), first_match.det_index.alias("first"))

    return (
        groups.withColumn(
            "kept", aggregate("boxes", F.slice("boxes", 1, 0), append_if_unsuppressed)
        )
        .select(*GROUP_KEYS, inline(transform("boxes", with_first_match)))
        .select(
            *GROUP_KEYS, "box", nullif("first", "box.det_index").alias("suppressed_by")
        )
    )


def _suppress_in_waves(boxes: DataFrame, block_size: int) -> DataFrame:
    """Run NMS on groups of any size by processing blocks of ranked boxes in growing waves.

    Boxes are only ever joined to kept boxes. In dense regions, the boxes kept by early waves
    suppress most of a later wave before its boxes are compared with each other.
    """
    box, partner = col("box"), col("partner")
    ranked, max_group_size = with_row_index(
        boxes, GROUP_KEYS, [_priority_key(box)], "place"
    )
    block = floor_div(col("place"), block_size)
    ranked = materialize(
        ranked.select(*GROUP_KEYS, box.withField("block", block).alias("box"))
    )

    kept = _suppress_within_blocks(ranked.filter(box.block == 0))
    start_block = 1
    while start_block * block_size < max_group_size:
        wave = ranked.filter(
            box.block.between(start_block, start_block * WAVE_GROWTH_FACTOR - 1)
        )
        kept = kept.union(_resolve_wave(materialize(_filter_unsuppressed(wave, kept))))
        start_block *= WAVE_GROWTH_FACTOR

    suppressors = (
        join_overlapping_boxes(ranked, kept, GROUP_KEYS)
        .filter(partner.det_index != box.det_index)
        .groupBy(*GROUP_KEYS, "box")
        .agg(F.min(_priority_key(partner)).det_index.alias("suppressed_by"))
    )
    result = ranked.join(suppressors, [*GROUP_KEYS, "box"], "left")
    return result.withColumn("box", box.dropFields("block"))


def _resolve_wave(wave: DataFrame) -> DataFrame:
    """Return the boxes to keep from a wave of blocks, iterating until the result converges.

    All blocks are processed in parallel, each excluding boxes suppressed by those that earlier
    blocks kept in the previous iteration. After n iterations the first n blocks are final; a few
    iterations are usually enough.
    """
    kept = _suppress_within_blocks(wave)
    while True:
        previous = kept
        kept = _suppress_within_blocks(_filter_unsuppressed(wave, kept))
        if (
            previous.union(kept)
            .groupBy(*GROUP_KEYS, "box")
            .count()
            .filter(col("count") == 1)
            .isEmpty()
        ):
            return kept


def _filter_unsuppressed(boxes: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the boxes that are not suppressed by a kept box from an earlier block."""
    pairs = join_overlapping_boxes(boxes, kept, GROUP_KEYS).filter(
        col("partner.block") < col("box.block")
    )
    return boxes.join(
        pairs.select(*GROUP_KEYS, "box").distinct(), [*GROUP_KEYS, "box"], "left_anti"
    )


def _suppress_within_blocks(boxes: DataFrame) -> DataFrame:
    result = _suppress_within_groups(
        boxes.withColumn("block", col("box.block")), [*GROUP_KEYS, "block"]
    )
    return materialize(
        result.filter(col("suppressed_by").isNull()).select(*GROUP_KEYS, "box")
    )


def _priority_key(box: Column) -> Column:
    return struct((-box.conf).alias("doubt"), box.det_index.alias("det_index"))
