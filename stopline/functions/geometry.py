"""Bounding box geometry.

A box is any struct column with the fields x1, y1, x2 and y2: left, top, right and bottom in
pixels, with y increasing downward. Degenerate and inverted boxes have zero area and never overlap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, rint, when

CORNERS = ("x1", "y1", "x2", "y2")
PIXEL_CORNERS = ("left_px", "top_px", "right_px", "bottom_px")


def center_x(box: Column) -> Column:
    """Return the x coordinate of the box center."""
    return (box.x1 + box.x2) / 2


def center_y(box: Column) -> Column:
    """Return the y coordinate of the box center."""
    return (box.y1 + box.y2) / 2


def area(box: Column) -> Column:
    """Return the box area, clamping a negative width or height to 0."""
    return _extent(box.x1, box.x2) * _extent(box.y1, box.y2)


def intersection_area(box_a: Column, box_b: Column) -> Column:
    """Return the intersection area of two boxes."""
    width = _extent(greatest(box_a.x1, box_b.x1), least(box_a.x2, box_b.x2))
    height = _extent(greatest(box_a.y1, box_b.y1), least(box_a.y2, box_b.y2))
    return width * height


def area_fraction(box: Column, partial_area: Column) -> Column:
    """Divide `partial_area` by the box area, which is clamped to at least one pixel."""
    return partial_area / greatest(area(box), lit(1.0))


def covered_fraction(box: Column, covering_box: Column) -> Column:
    """Return the fraction of `box` overlapped by `covering_box`."""
    return when(_are_disjoint(box, covering_box), 0.0).otherwise(
        area_fraction(box, intersection_area(box, covering_box))
    )


def contains_center(outer: Column, inner: Column) -> Column:
    """Return whether the center of `inner` lies within `outer`, edges included."""
    return center_x(inner).between(outer.x1, outer.x2) & center_y(inner).between(
        outer.y1, outer.y2
    )


def iou_exceeds_half(box_a: Column, box_b: Column) -> Column:
    """Return whether the intersection over union (IoU) is strictly greater than 0.5."""
    overlap = intersection_area(box_a, box_b)
    return ~_are_disjoint(box_a, box_b) & (
        overlap > (area(box_a) + area(box_b) - overlap) / 2
    )


def round_corners_to_pixels(box: Column) -> list[Column]:
    """Round the coordinates half to even, clamping only to the 32-bit integer range."""
    int_min = lit(-(2.0**31))
    int_max = lit(2.0**31 - 1)
    return [
        least(greatest(rint(box[corner]), int_min), int_max).cast("int").alias(name)
        for corner, name in zip(CORNERS, PIXEL_CORNERS)
    ]


def _are_disjoint(box_a: Column, box_b: Column) -> Column:
    """Check for separation on the x axis, which cheaply skips the area math for most pairs."""
    return (box_a.x1 >= box_b.x2) | (box_b.x1 >= box_a.x2)


def _extent(low: Column, high: Column) -> Column:
    return greatest(high - low, lit(0.0))
