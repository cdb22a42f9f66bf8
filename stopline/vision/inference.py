"""Run a pretrained ONNX object detector over a DataFrame of images.

The model takes one RGB image as a 1 x 3 x height x width tensor with values from 0 to 1. It
returns a 1 x (4 + classes) x candidates tensor: each candidate's center x, center y, width and
height in input pixels, then its score for each class. Most one-stage detectors export this way.
If the model's input size is dynamic, images keep their native resolution. If its batch size is
dynamic too, small images of equal size are batched together.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, col, desc, posexplode, row_number, struct
from pyspark.sql.types import ArrayType

from stopline.functions.geometry import CORNERS
from stopline.operators.hints import repartition_if_needed
from stopline.schemas import DOUBLE, LONG, OBJECT_DETECTIONS, STRING, build_schema
from stopline.sources.workspace import write_table
from stopline.vision.boxes import CONFIDENCE_THRESHOLD
from stopline.vision.rasters import (
    Rows,
    map_rows,
    select_readable_rasters,
    to_rgb_array,
    small_arrow_batches,
    small_file_partitions,
)
from stopline.vision.suppression import find_suppressors

CANDIDATES = OBJECT_DETECTIONS[:-1]
# The Python worker returns one row per image, with its candidates in these array columns.
LISTS = build_schema(
    label=ArrayType(STRING), **dict.fromkeys(("conf", *CORNERS), ArrayType(DOUBLE))
)
PROPOSALS = build_schema(LISTS, image_id=LONG)
# Letterbox fill value for models with a fixed input size.
PADDING_GRAY = 114
# Limit the model size because every running task holds its own copy.
MAX_MODEL_BYTES = 1 << 30
# Pixel budgets for one inference batch and for the buffer used to group images by size.
RUN_PIXELS, WAITING_PIXELS = 1 << 15, 1 << 20


def detect(
    pictures: DataFrame,
    model: bytes,
    labels: Sequence[str],
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Detect objects in every readable image, indexed by descending confidence.

    `labels` names the model's classes; unnamed classes fall back to their index. Non-maximum
    suppression keeps only the best candidate per object. The model emits a fixed number of
    candidates, which bounds the size of each image's window partition.
    """
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(model)} bytes is too large to load in every task"
        )
    broadcast_model = pictures.sparkSession.sparkContext.broadcast(model)
    class_names = dict(enumerate(labels))
    with small_file_partitions(pictures.sparkSession), small_arrow_batches(
        pictures.sparkSession
    ):
        rasters = repartition_if_needed(select_readable_rasters(pictures), "image_id")
        proposals = map_rows(
            rasters,
            lambda rows: _run_inference(
                rows, broadcast_model.value, class_names, threshold
            ),
            PROPOSALS,
        )
        exploded_cols = posexplode(arrays_zip(*LISTS.names)).alias("det_index", "found")
        flattened = proposals.select("image_id", exploded_cols).select(
            "image_id", "det_index", "found.*"
        )
        candidates = write_table(flattened)
    box = struct("det_index", col("label").alias("object_class"), "conf", *CORNERS)
    boxes = candidates.select("image_id", box.alias("box"))
    confidence_window = Window.partitionBy("image_id").orderBy(
        desc("box.conf"), "box.det_index"
    )
    return (
        find_suppressors(boxes)
        .filter(col("suppressed_by").isNull())
        .select(
            "image_id",
            (row_number().over(confidence_window) - 1).alias("det_index"),
            col("box.object_class").alias("label"),
            *[f"box.{name}" for name in ("conf", *CORNERS)],
        )
    )


def _run_inference(
    pictures: Rows, model: bytes, class_names: dict[int, str], threshold: float
) -> Rows:
    """Load the model once per task and run it single-threaded, as Spark runs one task per core."""
    import onnxruntime

    if (first_image := next(pictures, None)) is None:
        return
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
    (model_input,) = session.get_inputs()
    batch_size, _, height, width = (
        dim if isinstance(dim, int) else None for dim in model_input.shape
    )
    max_batch_pixels = 0 if batch_size or height or width else RUN_PIXELS

    for batch in _runs(chain([first_image], pictures), max_batch_pixels):
        input_size = height or batch[0]["height"], width or batch[0]["width"]
        tensors, scales = zip(
            *(_letterbox(to_rgb_array(image), *input_size) for image in batch)
        )
        batch_tensor = np.concatenate(tensors) if len(batch) > 1 else tensors[0]
        outputs = session.run(None, {model_input.name: batch_tensor})[0]
        for image, output, scale in zip(batch, outputs, scales, strict=True):
            yield _extract_candidates(image, output, scale, class_names, threshold)


def _runs(pictures: Rows, max_batch_pixels: int) -> Iterator[tuple[dict, ...]]:
    """Yield batches of same-size images, each within `max_batch_pixels` or holding a single image."""
    size_key = itemgetter("height", "width")
    while buffered := _next_batch(pictures, WAITING_PIXELS):
        for (height, width), group in groupby(sorted(buffered, key=size_key), size_key):
            yield from batched(group, max(max_batch_pixels // (height * width), 1))


def _next_batch(pictures: Rows, pixels: int) -> list[dict]:
    """Consume images until their total pixel count reaches `pixels` or the input is exhausted."""
    batch = []
    while pixels > 0 and (image := next(pictures, None)):
        batch.append(image)
        pixels -= image["height"] * image["width"]
    return batch


def _extract_candidates(
    image: dict,
    output: np.ndarray,
    scale: float,
    class_names: dict[int, str],
    threshold: float,
) -> dict:
    """Return candidates meeting the threshold, cast to float64 to avoid rounding it to the score dtype."""
    keep_indices = np.flatnonzero(output[4:].max(axis=0) >= np.float64(threshold))
    output = output[:, keep_indices].astype(np.float64)
    centers = output[:2]
    sizes = output[2:4]
    scores = output[4:]
    bounds = np.array([image["width"], image["height"]] * 2)
    corners = (np.vstack([centers - sizes / 2, centers + sizes / 2]).T / scale).clip(
        0, bounds
    )
    return dict(
        zip(CORNERS, corners.T.tolist()),
        image_id=image["image_id"],
        label=[
            class_names.get(class_id, str(class_id))
            for class_id in scores.argmax(axis=0).tolist()
        ],
        conf=scores.max(axis=0).tolist(),
    )


def _letterbox(rgb: np.ndarray, height: int, width: int) -> tuple[np.ndarray, float]:
    """Resize to the model's input size, preserving aspect ratio and padding the right and bottom."""
    scale = min(height / rgb.shape[0], width / rgb.shape[1])
    planes = rgb.transpose(2, 0, 1).astype(np.float32)
    if scale != 1:
        planes = _resize_last_axis(
            _resize_last_axis(planes, scale).swapaxes(1, 2), scale
        ).swapaxes(1, 2)
    tensor = np.full((1, 3, height, width), PADDING_GRAY, np.float32)
    tensor[0, :, : planes.shape[1], : planes.shape[2]] = planes
    return tensor / 255, scale


def _resize_last_axis(planes: np.ndarray, scale: float) -> np.ndarray:
    """Resize the last axis using linear interpolation."""
    length = planes.shape[-1]
    source_coords = (
        (np.arange(max(round(length * scale), 1)) + 0.5) / scale - 0.5
    ).clip(0, length - 1)
    lower = np.floor(source_coords).astype(int)
    upper = np.ceil(source_coords).astype(int)
    weight = (source_coords - lower).astype(np.float32)
    return planes[..., lower] * (1 - weight) + planes[..., upper] * weight
