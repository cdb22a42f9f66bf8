"""Column expressions for reading individual pixels inside the JVM.

These expressions expect the image columns width, height, channels (1 for grayscale, 3 for RGB, 4
for RGBA) and pixels (one byte per channel, in row-major order from the top left).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    greatest,
    least,
    length,
    lit,
    rint,
    shiftright,
    substring,
    try_multiply,
    when,
)

# A light is red if its red channel exceeds MIN_RED_VALUE and exceeds both green and blue by more
# than RED_MARGIN.
MIN_RED_VALUE = 120
RED_MARGIN = 30


def is_valid_image() -> Column:
    """Return whether the pixel buffer length equals width * height * channels. Never null."""
    expected_bytes = try_multiply(
        col("width").cast("long") * col("height"), col("channels")
    )
    return coalesce(length("pixels") == expected_bytes, lit(False))


def center_pixel(low: Column, high: Column, size: Column) -> Column:
    """Return the pixel index midway between two box edges, clamped to [0, size - 1]."""
    midpoint = (rint(low) + rint(high)) / 2
    return greatest(least(midpoint, size - 1), lit(0)).cast("int")


def color_at(x: Column, y: Column) -> Column:
    """Return the pixel as a 0xRRGGBB integer. Grayscale is expanded to RGB; alpha is ignored."""
    start = (y * col("width") + x) * col("channels") + 1
    is_grayscale = col("channels") == 1
    pixel_bytes = substring("pixels", start, when(is_grayscale, 1).otherwise(3))
    return conv(F.hex(pixel_bytes), 16, 10).cast("int") * when(
        is_grayscale, 0x010101
    ).otherwise(1)


def split_color(color: Column) -> dict[str, Column]:
    """Split a 0xRRGGBB integer into its red, green and blue channels."""
    shifts = {"red": 16, "green": 8, "blue": 0}
    return {
        name: shiftright(color, bits).bitwiseAND(0xFF) for name, bits in shifts.items()
    }


def is_red(red: Column, green: Column, blue: Column) -> Column:
    """The fixed color test for a red traffic light."""
    return (red > MIN_RED_VALUE) & (red - greatest(green, blue) > RED_MARGIN)
