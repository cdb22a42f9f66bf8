"""Test partitioning and batching in the image jobs, using synthetic images and models."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest

from stopline.jobs import detector
from stopline.schemas import CAMERA_IMAGES, IMAGE_UPLOADS
from stopline.vision import inference, png, rasters, uploads
from tests.rows import (
    RED,
    collect_multiset,
    make_solid_raster,
    make_df,
    make_picture,
    make_upload,
    write_rows,
)
from tests.tiny_model import build_pixel_model, build_tiny_model


@contextmanager
def tasks_per_stage(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


def test_many_small_photos_are_decoded_in_few_tasks(spark, tmp_path):
    jvm = spark._jvm
    cores = spark.sparkContext.defaultParallelism
    black_image = jvm.java.awt.image.BufferedImage(8, 8, 1)
    jvm.javax.imageio.ImageIO.write(
        black_image, "jpg", jvm.java.io.File(f"{tmp_path}/black.jpg")
    )
    upload_rows = [
        make_upload(n, (tmp_path / "black.jpg").read_bytes())
        for n in range(300 * cores)
    ]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    with tasks_per_stage(spark) as task_counts:
        result_df = detector.decode_uploads(spark, uploads_path, f"{tmp_path}/out")
    assert collect_multiset(result_df, "status", "file_format", "red_sum") == {
        ("ok", "jpeg", 0): len(upload_rows)
    }
    assert max(task_counts) <= 5 * cores
    assert spark.conf.get(uploads.CODE_GENERATION_SETTING) == "FALLBACK"


def test_highly_compressible_images_are_written_to_multiple_files_per_core(
    spark, tmp_path
):
    content = png.encode(make_solid_raster(RED, 2, 2))
    cores = spark.sparkContext.defaultParallelism
    upload_rows = [make_upload(n, content) for n in range(3_000 * cores)]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    detector.decode_uploads(spark, uploads_path, f"{tmp_path}/out")
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/status=ok/*.parquet")
    ]
    assert sum(rows_per_file) == len(upload_rows)
    assert len(rows_per_file) >= 2 * cores
    assert max(rows_per_file) == rasters.PORTIONED_FILES["maxRecordsPerFile"]


def test_same_size_images_are_batched_without_changing_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_run = onnxruntime.InferenceSession.run
    shapes = [(2, 3, 3), (3, 2, 3), (2, 3, 1), (2, 3, 4)] * 5 + [(200, 200, 3)] * 2
    images = [
        make_picture(n, rng.integers(0, 256, shape, np.uint8))
        for n, shape in enumerate(shapes)
    ]

    def spy_run(session, outputs, inputs):
        batch_sizes.append(len(inputs["picture"]))
        return original_run(session, outputs, inputs)

    def infer_candidates(model: bytes) -> list[dict]:
        candidates = inference._run_inference(iter(images), model, {}, 0.5)
        return sorted(candidates, key=lambda row: row["image_id"])

    unbatched = infer_candidates(build_pixel_model(pictures=1))
    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    assert infer_candidates(build_pixel_model()) == unbatched != []
    assert sorted(batch_sizes) == [1, 1, 5, 15]
    monkeypatch.setattr(inference, "WAITING_PIXELS", 20)
    assert infer_candidates(build_pixel_model()) == unbatched


def test_arrow_batches_of_images_have_bounded_size(spark, tmp_path, monkeypatch):
    noise = np.random.default_rng(0).integers(0, 256, (64, 64, 3), np.uint8)
    batch_bytes = 50_000
    num_images = 40 * spark.sparkContext.defaultParallelism
    upload_rows = [make_upload(n, png.encode(noise)) for n in range(num_images)]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    (tmp_path / "model.onnx").write_bytes(build_tiny_model([(8, 8, 2, 2, 0.5)]))
    row_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(spark.range(0)).mapInArrow

    def record_batch_size(batch):
        row_count.add(batch.num_rows)
        oversized_count.add(int(batch.nbytes > 2 * batch_bytes))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(rasters, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", spy_map_in_arrow)
    images_path = f"{tmp_path}/pictures"
    detections_path = f"{tmp_path}/detections"
    detector.decode_uploads(spark, uploads_path, images_path)
    detections_df = detector.detect_objects(
        spark, images_path, f"{tmp_path}/model.onnx", detections_path
    )
    evidence_df = detector.write_evidence(
        spark, images_path, detections_path, f"{tmp_path}/evidence"
    )
    assert (detections_df.count(), evidence_df.count()) == (num_images, num_images)
    assert (row_count.value, oversized_count.value) == (3 * num_images, 0)


@pytest.mark.parametrize(
    ("threshold", "found"), [(0.35, 0), (float(np.float32(0.35)), 1)]
)
def test_confidence_threshold_is_not_rounded_to_float32(spark, threshold, found):
    images_df = make_df(
        spark, [make_picture(1, make_solid_raster((255, 255, 255)))], CAMERA_IMAGES
    )
    model = build_tiny_model([(8, 8, 2, 2, 0.35)])
    assert inference.detect(images_df, model, [], threshold).count() == found
