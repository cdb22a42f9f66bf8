"""Slow, byte-by-byte reference decoder for all PNG formats, used to verify decoded images."""

import io
import struct
import zlib

import numpy as np

CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 interlacing passes, each as four digits: x offset, y offset, x step and y step.
INTERLACING = "0088 4088 0448 2044 0224 1022 0112"


def decode_any_png(content: bytes) -> np.ndarray:
    """Decode a complete PNG file into a height x width x 3 array of values from 0 to 255."""
    chunks, offset = {}, 8
    while offset < len(content):
        size, type_code = struct.unpack_from(">I4s", content, offset)
        chunks[type_code] = (
            chunks.get(type_code, b"") + content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    stream = io.BytesIO(zlib.decompress(chunks[b"IDAT"]))
    bits_per_pixel = bit_depth * CHANNELS[color_type]

    samples = np.zeros((height, width, CHANNELS[color_type]), int)
    for pass_spec in INTERLACING.split() if interlaced else ["0011"]:
        x_offset, y_offset, x_step, y_step = map(int, pass_spec)
        pass_samples = samples[y_offset::y_step, x_offset::x_step]
        scanline = [0] * -(-pass_samples.shape[1] * bits_per_pixel // 8)
        for row in pass_samples if scanline else ():
            type_code, *filtered = stream.read(1 + len(scanline))
            scanline = _unfilter_scanline(
                type_code, filtered, scanline, max(bits_per_pixel // 8, 1)
            )
            bits = np.unpackbits(np.uint8(scanline))[: row.size * bit_depth].reshape(
                *row.shape, bit_depth
            )
            row[:] = bits @ 2 ** np.arange(bit_depth)[::-1]
    if color_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[:, :, 0]]
    return (
        samples[:, :, [0, 1, 2] if color_type in (2, 6) else [0, 0, 0]]
        * 255
        // (2**bit_depth - 1)
    )


def _unfilter_scanline(
    filter_type: int, filtered: list[int], previous: list[int], bytes_per_pixel: int
) -> list[int]:
    scanline = [0] * bytes_per_pixel
    previous = [0] * bytes_per_pixel + previous
    for i, value in enumerate(filtered):
        left, above, upper_left = (
            scanline[i],
            previous[i + bytes_per_pixel],
            previous[i],
        )
        paeth = min(
            (left, above, upper_left),
            key=lambda neighbor: abs(left + above - upper_left - neighbor),
        )
        scanline.append(
            (value + (0, left, above, (left + above) // 2, paeth)[filter_type]) % 256
        )
    return scanline[bytes_per_pixel:]
