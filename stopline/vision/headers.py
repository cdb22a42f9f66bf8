"""Parse image file headers without decoding pixel data."""

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

from stopline.vision import png

JPEG, PNG = "jpeg", "png"
JPEG_SIGNATURE = b"\xff\xd8\xff"
# JPEG markers: baseline and progressive frame headers (SOF), color profile (APP2), end of image (EOI).
FRAMES = (0xC0, 0xC1, 0xC2)
PROFILE = 0xE2
END = 0xD9
# Within entropy-coded data, 0xFF is only ever followed by zero or a restart marker.
MARKER_PATTERN = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")
# Upper bound on the compression ratio of a deflate stream.
MAX_COMPRESSION_RATIO = 1032


class ImageHeader(NamedTuple):
    """An image's file format and dimensions."""

    file_format: str
    width: int
    height: int


def read_header(content: bytes) -> ImageHeader:
    """Parse a JPEG or PNG header. Raises ValueError for other formats or truncated files."""
    try:
        if content.startswith(png.SIGNATURE):
            width, height, bit_depth = struct.unpack_from(">IIB", content, 16)
            if width * height * bit_depth > 8 * MAX_COMPRESSION_RATIO * len(content):
                raise ValueError("PNG file that is too short for its size")
            return ImageHeader(PNG, width, height)
        if content.startswith(JPEG_SIGNATURE):
            frame_offsets = [
                start
                for marker, start, _ in _iter_jpeg_segments(content)
                if marker in FRAMES
            ]
            height, width = struct.unpack_from(">HH", content, frame_offsets[0] + 5)
            return ImageHeader(JPEG, width, height)
    except (struct.error, IndexError) as error:
        raise ValueError("picture file without a usable header") from error
    raise ValueError("neither a JPEG nor a PNG file")


def strip_color_profile(content: bytes) -> bytes:
    """Remove a JPEG's color profile so decoders don't apply it. Other formats are unchanged."""
    if content.startswith(JPEG_SIGNATURE):
        for marker, start, end in reversed(list(_iter_jpeg_segments(content))):
            if marker == PROFILE:
                content = content[:start] + content[end:]
    return content


def _iter_jpeg_segments(jpeg: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield (marker, start, end) per segment. Reject truncated files, which decoders partly render."""
    end = 2
    while match := MARKER_PATTERN.search(jpeg, end):
        if match[0][1] == END:
            return
        end = match.end() + int.from_bytes(jpeg[match.end() : match.end() + 2])
        yield match[0][1], match.start(), end
    raise ValueError("JPEG file that is cut off")
