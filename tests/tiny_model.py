"""A synthetic ONNX detector with fixed candidates whose scores scale with image brightness.

Models are encoded directly as protobuf fields, so the tests need no model-building dependency.
"""

from collections.abc import Sequence

import numpy as np

INPUT_SIZE = 32


def build_tiny_model(candidates: Sequence[Sequence[float]]) -> bytes:
    """Build a model from candidates given as center x, center y, width, height and one score per class."""
    predictions = np.array(candidates, np.float32).T[None]
    nodes = [
        _encode_node("ReduceMax", ["picture"], "brightness", keepdims=0),
        _encode_node("Mul", ["scores", "brightness"], "scaled"),
        _encode_node("Concat", ["boxes", "scaled"], "found", axis=1),
    ]
    graph = _encode_fields(
        *[(1, node) for node in nodes],
        (2, "tiny"),
        (5, _encode_tensor("boxes", predictions[:, :4])),
        (5, _encode_tensor("scores", predictions[:, 4:])),
        (11, _encode_value_info("picture", 1, 3, INPUT_SIZE, INPUT_SIZE)),
        (12, _encode_value_info("found", *predictions.shape)),
    )
    return _encode_fields((1, 8), (7, graph), (8, _encode_fields((2, 17))))


def build_pixel_model(pictures: int | str = "any") -> bytes:
    """Build a model for any image size that maps each pixel's RGB values to a box and two class scores."""
    nodes = [
        _encode_node("Reshape", ["picture", "flat"], "colors"),
        _encode_node("Concat", ["colors", "colors"], "found", axis=1),
    ]
    shape_tensor = _encode_fields(
        (1, 3), (2, 7), (8, "flat"), (9, np.array([0, 3, -1], np.int64).tobytes())
    )
    graph = _encode_fields(
        *[(1, node) for node in nodes],
        (2, "pixels"),
        (5, shape_tensor),
        (11, _encode_value_info("picture", pictures, 3, "height", "width")),
        (12, _encode_value_info("found", pictures, 6, "candidates")),
    )
    return _encode_fields((1, 8), (7, graph), (8, _encode_fields((2, 17))))


def _encode_node(
    op_type: str, input_names: list[str], output_name: str, **attrs: int
) -> bytes:
    attr_fields = [
        (5, _encode_fields((1, name), (3, value), (20, 2)))
        for name, value in attrs.items()
    ]
    return _encode_fields(
        *[(1, name) for name in input_names],
        (2, output_name),
        (4, op_type),
        *attr_fields,
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    return _encode_fields(
        *[(1, dim) for dim in values.shape], (2, 1), (8, name), (9, values.tobytes())
    )


def _encode_value_info(name: str, *dims: int | str) -> bytes:
    shape = _encode_fields(
        *[(1, _encode_fields((1 if isinstance(dim, int) else 2, dim))) for dim in dims]
    )
    return _encode_fields(
        (1, name), (2, _encode_fields((1, _encode_fields((1, 1), (2, shape)))))
    )


def _encode_fields(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
