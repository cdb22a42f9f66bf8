"""Codec for the PNG subset that the cameras use: 8 or 16 bits per channel, non-interlaced."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
HEADER_FORMAT = ">IIBBBBB"
# Channel count per PNG color type: grayscale, RGB, palette index, grayscale with alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
RGB, PALETTE = 2, 3


def decode(content: bytes) -> np.ndarray:
    """Decode a PNG to a height x width x 3 uint8 array. Raises ValueError if invalid or unsupported."""
    try:
        return _decode(content)
    except (zlib.error, struct.error, LookupError, OverflowError) as error:
        raise ValueError(f"broken PNG file: {error!r}") from error


def encode(rgb: np.ndarray) -> bytes:
    """Encode a height x width x 3 uint8 array as a PNG."""
    height, width, _ = rgb.shape
    scanlines = np.zeros((height, 1 + width * 3), np.uint8)
    scanlines[:, 1:] = rgb.reshape(height, -1)
    header = struct.pack(HEADER_FORMAT, width, height, 8, RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def to_rgb(samples: np.ndarray) -> np.ndarray:
    """Convert to RGB, expanding grayscale to three channels and dropping alpha without blending."""
    is_gray = samples.shape[2] < 3
    return samples[:, :, :1].repeat(3, axis=2) if is_gray else samples[:, :, :3].copy()


def _decode(content: bytes) -> np.ndarray:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    chunks: dict[bytes, bytearray] = {}
    for chunk_type, data in _iter_chunks(content):
        chunks.setdefault(chunk_type, bytearray()).extend(data)
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        HEADER_FORMAT, chunks[b"IHDR"]
    )
    if bit_depth not in (8, 16) or interlaced or not width * height:
        raise ValueError("unsupported kind of PNG file")

    scanline_bytes = 1 + width * CHANNELS[color_type] * bit_depth // 8
    decompressor = zlib.decompressobj()
    decompressed = decompressor.decompress(chunks[b"IDAT"], height * scanline_bytes)
    scanlines = np.frombuffer(decompressed, np.uint8).reshape(height, scanline_bytes)
    samples = _unfilter(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, -1).copy()
    )
    if color_type == PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[:, :, 0]]
    return to_rgb(samples[:, :, :: bit_depth // 8])


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield (type, data) per chunk, stopping at IEND or the first truncated or corrupt chunk."""
    start = len(SIGNATURE)
    while start + 12 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        checksum = struct.pack(">I", zlib.crc32(content[start + 4 : end]))
        if chunk_type == b"IEND" or content[end : end + 4] != checksum:
            return
        yield chunk_type, content[start + 8 : end]
        start = end + 4


def _unfilter(filter_types: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Reverse each scanline's filter: None, Sub, Up, Average or Paeth."""
    if filter_types.max() > 2:
        return _unfilter_by_diagonals(filter_types, samples)
    samples[filter_types == 1] = samples[filter_types == 1].cumsum(
        axis=1, dtype=np.uint8
    )
    for row in np.flatnonzero(filter_types[1:] == 2) + 1:
        samples[row] += samples[row - 1]
    return samples


def _unfilter_by_diagonals(filter_types: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Unfilter a whole diagonal per step, as pixels depend only on their left and upper neighbors."""
    height, width, channels = samples.shape
    unfiltered = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        neighbors = left, above, upper_left = np.stack(
            [unfiltered[y + 1, x], unfiltered[y, x + 1], unfiltered[y, x]]
        )
        paeth = (
            np.abs(left + above - upper_left - neighbors)
            .argmin(axis=0)
            .choose(neighbors)
        )
        predicted = filter_types[y, None].choose(
            [0, left, above, (left + above) // 2, paeth]
        )
        unfiltered[y + 1, x + 1] = (samples[y, x] + predicted) % 256
    return unfiltered[1:, 1:].astype(np.uint8)
