"""Tests for the PNG decoder against a byte-by-byte reference encoder. Corrupt files are synthetic."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from stopline.vision import png

COLOR_TYPE_BY_CHANNELS = {1: 0, 2: 4, 3: 2, 4: 6}
SIDE_LENGTHS = st.integers(1, 7)
RASTERS = arrays(np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.integers(1, 4)))
NOISE_RASTER = np.random.default_rng(0).integers(0, 256, (5, 4, 3), np.uint8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def make_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def filter_scanlines(raster: np.ndarray, filters: list[int]) -> bytes:
    padded = np.pad(raster.astype(int), ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y, filter_type in zip(range(raster.shape[0]), filters):
        data.append(filter_type)
        for x, channel in np.ndindex(raster.shape[1:]):
            (upper_left, above), (left, current) = padded[y : y + 2, x : x + 2, channel]
            paeth = min(
                (left, above, upper_left),
                key=lambda neighbor: abs(left + above - upper_left - neighbor),
            )
            data.append(
                (current - (0, left, above, (left + above) // 2, paeth, 0)[filter_type])
                % 256
            )
    return bytes(data)


def make_png(
    raster: np.ndarray, filters=(0,) * 7, palette: bytes = b"", **header_overrides: int
) -> bytes:
    """Build a PNG with pixel data split over two IDAT chunks; `header_overrides` replace IHDR fields."""
    height, width, channels = raster.shape
    header = {"width": width, "height": height, "depth": 8}
    header |= {
        "color": COLOR_TYPE_BY_CHANNELS[channels],
        "method": 0,
        "filter": 0,
        "interlaced": 0,
    }
    compressed = zlib.compress(filter_scanlines(raster, filters))
    chunks = [
        make_chunk(
            b"IHDR", struct.pack(">IIBBBBB", *(header | header_overrides).values())
        ),
        (
            make_chunk(b"PLTE", palette)
            if palette
            else make_chunk(b"gAMA", struct.pack(">I", 45455))
        ),
        make_chunk(b"IDAT", compressed[:5]),
        make_chunk(b"IDAT", compressed[5:]),
        make_chunk(b"IEND", b""),
    ]
    return png.SIGNATURE + b"".join(chunks)


@HYPOTHESIS_SETTINGS
@given(RASTERS, st.lists(st.integers(0, 4), min_size=7, max_size=7))
def test_every_filter_and_color_type_decodes_to_rgb(raster, filters):
    expected = raster[:, :, [0, 1, 2] if raster.shape[2] >= 3 else [0, 0, 0]]
    assert np.array_equal(png.decode(make_png(raster, filters)), expected)


@HYPOTHESIS_SETTINGS
@given(arrays(np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.just(3))))
def test_encode_decode_round_trip(rgb):
    assert np.array_equal(png.decode(png.encode(rgb)), rgb)


def test_16_bit_samples_are_truncated_to_high_byte():
    png_16_bit = make_png(
        np.array([[[1, 200], [250, 3]]], np.uint8), [4], depth=16, color=0
    )
    assert png.decode(png_16_bit).tolist() == [[[1] * 3, [250] * 3]]


def test_palette_indices_decode_to_rgb():
    indexed_png = make_png(
        np.array([[[1], [0]]], np.uint8), palette=bytes(range(6)), color=3
    )
    assert png.decode(indexed_png).tolist() == [[[3, 4, 5], [0, 1, 2]]]


def test_rejects_file_truncated_before_end_of_pixel_data():
    valid_png = make_png(NOISE_RASTER)
    for length in range(len(valid_png) - len(make_chunk(b"IEND", b""))):
        with pytest.raises(ValueError):
            png.decode(valid_png[:length])


@pytest.mark.parametrize(
    "flaw",
    [
        {"height": 6},
        {"width": 0},
        {"width": 2**31, "height": 2**31},
        {"depth": 16},
        {"color": 9},
        {"color": 3},
        {"interlaced": 1},
        {"filters": [5] * 7},
    ],
    ids=str,
)
def test_rejects_malformed_or_unsupported_file(flaw):
    with pytest.raises(ValueError):
        png.decode(make_png(NOISE_RASTER, **flaw))
