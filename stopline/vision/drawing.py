"""Render evidence images, with annotations outlined in red and captioned in yellow."""

import zlib
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, length, lit, pmod

from stopline.functions.numbers import floor_div
from stopline.operators.hints import ROW_BYTES, with_join_hint
from stopline.schemas import BINARY, INT, LONG, build_schema
from stopline.sources.workspace import write_table
from stopline.vision import png
from stopline.vision.crowds.packs import MAX_CHUNK_SIZE
from stopline.vision.rasters import (
    Rows,
    map_rows,
    select_readable_rasters,
    to_rgb_array,
)

# Overlays store one palette index per pixel: transparent, red or yellow. The higher index is on top.
OUTLINE, CAPTION = 1, 2
PALETTE = np.array([(0, 0, 0), (255, 0, 0), (255, 255, 0)], np.uint8)
MAX_OVERLAYS = 32

# Stroke width grows by one pixel for every this many pixels of the image's shorter side.
PIXELS_PER_STROKE = 200
MAX_STROKE_WIDTH = 3

# 3 x 5 bitmap font: one octal digit per row, top to bottom, with the high bit as the left pixel.
FONT = """
    A:25755 B:65656 C:34443 D:65556 E:74647 F:74644 G:34553 H:55755 I:72227 J:11152 K:55655 L:44447
    M:57755 N:65555 O:25552 P:65644 Q:25563 R:65655 S:34216 T:72222 U:55557 V:55552 W:55775 X:55255
    Y:55222 Z:71247 0:75557 1:26227 2:61247 3:61216 4:55711 5:74616 6:34757 7:71222 8:75757 9:75716
    .:00002 (:12221 ):42224
"""
GLYPHS = {
    entry[0]: np.array(
        [[int(row) & bit > 0 for bit in (4, 2, 1, 0)] for row in entry[2:]]
    )
    for entry in FONT.split()
}
BLANK_GLYPH = np.zeros((5, 4), bool)

OVERLAYS_SCHEMA = build_schema(image_id=LONG, boxes=LONG, overlay=BINARY)
EVIDENCE_SCHEMA = build_schema(
    image_id=LONG, width=INT, height=INT, boxes=LONG, png=BINARY
)


def draw_annotations(pictures: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return an annotated PNG and an annotation count for every readable image.

    Annotations are first rendered to overlays, which need only the image dimensions. A regular
    image has one overlay; a skewed image has up to MAX_OVERLAYS, rendered in separate tasks. Pixel
    data is shuffled only if the overlays are too large to broadcast.
    """
    salt = pmod(floor_div(col("det_index"), MAX_CHUNK_SIZE), lit(MAX_OVERLAYS))
    rasters = select_readable_rasters(pictures)
    partitioned_annotations = (
        annotations.join(rasters.select("image_id", "width", "height"), "image_id")
        .repartition("image_id", salt)
        .sortWithinPartitions("image_id")
    )
    overlays = write_table(
        map_rows(partitioned_annotations, _render_overlays, OVERLAYS_SCHEMA)
        .groupBy("image_id")
        .agg(F.sum("boxes").alias("boxes"), collect_list("overlay").alias("overlays"))
    )
    (total_bytes,) = (
        overlays.select(explode("overlays"))
        .agg(F.sum(length("col") + ROW_BYTES))
        .first()
    )
    joined = rasters.join(
        with_join_hint(overlays, (total_bytes or 0) // ROW_BYTES), "image_id", "left"
    )
    return map_rows(
        joined.fillna({"boxes": 0}), _render_annotated_images, EVIDENCE_SCHEMA
    )


def _render_overlays(strokes: Rows) -> Rows:
    for (image_id, *shape), boxes in groupby(
        strokes, itemgetter("image_id", "height", "width")
    ):
        overlay = np.zeros(shape, np.uint8)
        count = 0
        for box in boxes:
            _draw_box(overlay, box)
            count += 1
        yield {
            "image_id": image_id,
            "boxes": count,
            "overlay": zlib.compress(overlay, 1),
        }


def _draw_box(overlay: np.ndarray, box: dict) -> None:
    stroke_width = min(
        max(min(overlay.shape) // PIXELS_PER_STROKE, 1), MAX_STROKE_WIDTH
    )
    left, right = sorted((box["left_px"], box["right_px"]))
    top, bottom = sorted((box["top_px"], box["bottom_px"]))
    for y in (top, max(bottom + 1 - stroke_width, top)):
        _draw_edge(overlay, left, y, right + 1, min(y + stroke_width, bottom + 1))
    for x in (left, max(right + 1 - stroke_width, left)):
        _draw_edge(overlay, x, top, min(x + stroke_width, right + 1), bottom + 1)

    text = f"{box['annotation']} {box['conf']:.2f}".upper()
    bitmap = np.concatenate([GLYPHS.get(char, BLANK_GLYPH) for char in text], axis=1)
    caption = bitmap.repeat(stroke_width, axis=0).repeat(
        stroke_width, axis=1
    ) * np.uint8(CAPTION)
    _blit(overlay, left + stroke_width + 1, top + stroke_width + 1, caption)


def _draw_edge(
    overlay: np.ndarray, left: int, top: int, right: int, bottom: int
) -> None:
    """Fill a rectangle, clipped to the image bounds. `right` and `bottom` are exclusive."""
    region = overlay[max(top, 0) : max(bottom, 0), max(left, 0) : max(right, 0)]
    np.maximum(region, OUTLINE, out=region)


def _blit(overlay: np.ndarray, x: int, y: int, bitmap: np.ndarray) -> None:
    """Draw `bitmap` with its top-left corner at (x, y), clipped to the image bounds."""
    visible = bitmap[max(-y, 0) :, max(-x, 0) :]
    target = overlay[max(y, 0) :, max(x, 0) :][: visible.shape[0], : visible.shape[1]]
    np.maximum(target, visible[: target.shape[0], : target.shape[1]], out=target)


def _render_annotated_images(pictures: Rows) -> Rows:
    for image in pictures:
        rgb = to_rgb_array(image)
        if image["overlays"]:
            overlays = (
                np.frombuffer(zlib.decompress(blob), np.uint8)
                for blob in image["overlays"]
            )
            merged = reduce(np.maximum, overlays)
            drawn_indices = np.flatnonzero(merged)
            rgb.reshape(-1, 3)[drawn_indices] = PALETTE[merged[drawn_indices]]
        yield {name: image.get(name) for name in EVIDENCE_SCHEMA.names} | {
            "png": png.encode(rgb)
        }
