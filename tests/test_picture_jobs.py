"""Test image decoding, object detection and annotation. The corrupt files are synthetic."""

import numpy as np
import onnxruntime
import pytest
from pyspark.sql.functions import col

from stopline.jobs import detector
from stopline.plans import cameras
from stopline.schemas import (
    CAMERA_IMAGES,
    DOUBLE,
    IMAGE_UPLOADS,
    INT,
    LONG,
    OBJECT_DETECTIONS,
    STRING,
    build_schema,
)
from stopline.sources.detector_store import read_store
from stopline.vision import drawing, inference, png
from stopline.vision.rules import find_annotations
from tests.expected import ask
from tests.plain_png import decode_any_png
from tests.rows import (
    GRAY,
    NOON,
    RED,
    collect_multiset,
    make_box,
    make_solid_raster,
    make_df,
    make_detections,
    make_picture,
    collect_tuples,
    make_upload,
    write_rows,
)
from tests.tiny_model import build_tiny_model

LABELS = ["person", "motorcycle"]
CANDIDATES = [
    (16, 12, 4, 8, 0.75, 0.125, 0),
    (16, 12.5, 4, 8, 0.625, 0, 0),
    (16, 16, 10, 20, 0, 0.875, 0),
    (3, 3, 2, 2, 0, 0, 0.5),
    (8, 8, 2, 2, 0.25, 0, 0),
]
WHITE = (255, 255, 255)
ANNOTATIONS_SCHEMA = build_schema(
    image_id=LONG,
    det_index=INT,
    annotation=STRING,
    conf=DOUBLE,
    **dict.fromkeys(("left_px", "top_px", "right_px", "bottom_px"), INT),
)


def read_with_spark_reader(spark, image_dir) -> dict[str, np.ndarray]:
    """Decode a directory's valid images with Spark's image source, keyed by file name."""
    images = (
        spark.read.load(str(image_dir), "image", dropInvalid=True)
        .select("image.*")
        .collect()
    )
    return {
        image.origin.rpartition("/")[2]: np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, image.nChannels
        )[:, :, [2, 1, 0] if image.nChannels > 1 else [0, 0, 0]]
        for image in images
    }


def test_decoded_uploads_match_spark_image_reader(spark, sample_dir, tmp_path):
    expected = {}
    for upload_id, content in ask(
        sample_dir, "SELECT upload_id, content FROM image_uploads"
    ):
        (tmp_path / str(upload_id)).write_bytes(content or b"")
        expected[upload_id] = ("unreadable" if content else "empty", *[None] * 5)
    for name, rgb in read_with_spark_reader(spark, tmp_path).items():
        expected[int(name)] = (
            "ok",
            rgb.shape[1],
            rgb.shape[0],
            *rgb.sum(axis=(0, 1)).tolist(),
        )
    decoded = collect_tuples(cameras.decode_uploads(spark, sample_dir))
    assert sorted(decoded) == sorted(
        (upload_id, *row) for upload_id, row in expected.items()
    )


def test_valid_images_are_stored_and_invalid_files_quarantined_with_content(
    spark, tmp_path
):
    valid_png = png.encode(make_solid_raster(RED))
    upload_rows = [
        make_upload(1, valid_png),
        make_upload(2, valid_png[:60]),
        make_upload(3, b""),
        make_upload(4, None),
    ]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    detector.decode_uploads(spark, uploads_path, f"{tmp_path}/out")
    images_df = spark.read.schema(CAMERA_IMAGES).parquet(f"{tmp_path}/out/status=ok")
    assert [row.asDict() for row in images_df.collect()] == [
        make_picture(1, make_solid_raster(RED))
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out").filter(col("status") != "ok")
    assert set(collect_tuples(quarantined_df, "image_id", "status", "content")) == {
        (2, "unreadable", valid_png[:60]),
        (3, "empty", b""),
        (4, "empty", None),
    }


def test_mixed_format_photos_are_decoded_in_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("stopline.vision.uploads.FILES_PER_LOT", 60)
    expected, images = {}, {}
    for upload_id, content in ask(
        sample_dir, "SELECT upload_id, content FROM photo_uploads"
    ):
        expected[upload_id] = ("unreadable" if content else "empty", *[None] * 6)
        if (content or b"").endswith(b"\xff\xd9"):
            (tmp_path / str(upload_id)).write_bytes(content)
        elif b"IEND" in (content or b""):
            images[upload_id] = "png", decode_any_png(content)
    images |= {
        int(name): ("jpeg", rgb)
        for name, rgb in read_with_spark_reader(spark, tmp_path).items()
    }
    for upload_id, (file_format, rgb) in images.items():
        expected[upload_id] = (
            "ok",
            file_format,
            *rgb.shape[1::-1],
            *rgb.sum(axis=(0, 1)).tolist(),
        )
    decoded = collect_tuples(cameras.import_photos_job(spark, sample_dir))
    assert sorted(decoded) == sorted(
        (upload_id, *row) for upload_id, row in expected.items()
    )


def test_oversized_image_is_distinguished_from_corrupt_file(spark, tmp_path):
    valid_png = png.encode(make_solid_raster(RED))
    bad_dimensions_png = valid_png[:16] + b"\x00\xff\xff\xff" * 2 + valid_png[24:]
    upload_rows = [
        make_upload(1, valid_png),
        make_upload(2, bad_dimensions_png),
        make_upload(3, b"\xff\xd8\xff\xe0"),
    ]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    result_df = detector.decode_uploads(
        spark, uploads_path, f"{tmp_path}/out", max_pixels=3_000
    )
    assert sorted(collect_tuples(result_df, "upload_id", "status", "reason")) == [
        (1, "too_large", "64 x 48 is more than the limit of 3000 pixels"),
        (2, "unreadable", "PNG file that is too short for its size"),
        (3, "unreadable", "JPEG file that is cut off"),
    ]


def test_directory_of_png_and_jpeg_files_is_imported_as_rgb(spark, tmp_path):
    photos_dir = tmp_path / "photos"
    photos_dir.mkdir()
    (photos_dir / "a.png").write_bytes(
        png.encode(make_solid_raster((200, 100, 20), 8, 8))
    )
    (photos_dir / "notes.txt").write_text("no picture")
    jvm = spark._jvm
    decoded = jvm.javax.imageio.ImageIO.read(jvm.java.io.File(f"{photos_dir}/a.png"))
    jvm.javax.imageio.ImageIO.write(
        decoded, "jpg", jvm.java.io.File(f"{photos_dir}/b.jpg")
    )

    imported_df = detector.import_pictures(
        spark, str(photos_dir), f"{tmp_path}/out", "A"
    )
    assert collect_multiset(imported_df, "status", "width") == {
        ("ok", 8): 2,
        ("unreadable", None): 1,
    }
    for channel_sums in collect_tuples(
        imported_df.dropna(), "red_sum", "green_sum", "blue_sum"
    ):
        assert np.array(channel_sums) / 64 == pytest.approx((200, 100, 20), abs=2)


def test_detections_are_thresholded_deduplicated_and_rescaled(spark):
    images_df = make_df(
        spark,
        [make_picture(1, make_solid_raster(WHITE)), make_picture(2, pixels=None)],
        CAMERA_IMAGES,
    )
    assert sorted(
        collect_tuples(
            inference.detect(images_df, build_tiny_model(CANDIDATES), LABELS)
        )
    ) == [
        (1, 0, "motorcycle", 0.875, 22.0, 12.0, 42.0, 48.0),
        (1, 1, "person", 0.75, 28.0, 16.0, 36.0, 32.0),
        (1, 2, "2", 0.5, 4.0, 4.0, 8.0, 8.0),
    ]


def test_confidence_depends_on_input_pixels(spark):
    dim_image_df = make_df(
        spark, [make_picture(1, make_solid_raster((110,), 32, 32))], CAMERA_IMAGES
    )
    detections = collect_tuples(
        inference.detect(dim_image_df, build_tiny_model(CANDIDATES), LABELS),
        "label",
        "conf",
    )
    assert detections == [("motorcycle", pytest.approx(0.875 * 110 / 255))]


def test_process_uploads_stores_violations_idempotently(spark, tmp_path):
    upload_rows = [
        make_upload(1, png.encode(make_solid_raster(WHITE))),
        make_upload(2, b"no picture"),
    ]
    uploads_path = write_rows(tmp_path / "uploads.parquet", upload_rows, IMAGE_UPLOADS)
    (tmp_path / "model.onnx").write_bytes(build_tiny_model(CANDIDATES))
    store_path = f"{tmp_path}/store"
    duplicates_path = write_rows(tmp_path / "twins.parquet", upload_rows, IMAGE_UPLOADS)
    paths = (
        [uploads_path, duplicates_path],
        f"{tmp_path}/model.onnx",
        store_path,
        f"{tmp_path}/out",
    )
    assert [
        detector.process_uploads(spark, *paths, labels=LABELS) for _ in range(2)
    ] == [2, 0]
    stored = collect_tuples(
        read_store(spark, store_path), "ts_text", "location", "violation_type"
    )
    assert stored == [(NOON.isoformat(), "A", "No Helmet")] * 2
    assert len(collect_multiset(read_store(spark, store_path), "violation_id")) == 2
    evidence_df = spark.read.parquet(f"{tmp_path}/out/uploads/evidence")
    assert collect_tuples(evidence_df, "image_id", "boxes") == [(1, 1)]


def test_current_model_detections_match_sequential_reference(spark, sample_dir):
    def intersection_area(box_a: np.ndarray, box_b: np.ndarray) -> float:
        return (
            (np.minimum(box_a[2:], box_b[2:]) - np.maximum(box_a[:2], box_b[:2]))
            .clip(0)
            .prod()
        )

    ((class_names, model),) = ask(
        sample_dir, "SELECT class_names, content FROM detector_models"
    )
    session = onnxruntime.InferenceSession(model)
    expected = []
    for upload_id, content in ask(
        sample_dir, "SELECT upload_id, content FROM image_uploads"
    ):
        if not (content or b"").endswith(b"IEND\xaeB`\x82"):
            continue
        rgb, detections = png.decode(content), []
        input_tensor = rgb.transpose(2, 0, 1)[None].astype(np.float32) / 255
        candidates = session.run(None, {"images": input_tensor})[0][0].T.astype(float)
        for row in sorted(
            candidates[candidates[:, 4:].max(axis=1) >= 0.35],
            key=lambda row: -row[4:].max(),
        ):
            bbox = np.concatenate([row[:2] - row[2:4] / 2, row[:2] + row[2:4] / 2])
            bbox, label = (
                bbox.clip(0, rgb.shape[1::-1] * 2),
                class_names[row[4:].argmax()],
            )
            same_class_boxes = (
                np.array(det[2:]) for det in detections if det[0] == label
            )
            if all(
                3 * intersection_area(bbox, b)
                <= intersection_area(bbox, bbox) + intersection_area(b, b)
                for b in same_class_boxes
            ):
                detections.append((label, row[4:].max(), *bbox))
        expected += [
            (upload_id, det_index, *det) for det_index, det in enumerate(detections)
        ]
    assert (
        sorted(collect_tuples(cameras.detect_objects(spark, sample_dir)))
        == sorted(expected)
        != []
    )


def test_every_rule_fires_on_uploaded_photos(spark, sample_dir):
    violations_df = cameras.process_uploads_job(spark, sample_dir)
    assert set(
        collect_multiset(
            violations_df, "upload_table", "upload_id", "rule_name", "det_index"
        ).values()
    ) == {1}
    assert set(collect_multiset(violations_df, "upload_table")) == {
        ("image_uploads",),
        ("photo_uploads",),
    }
    assert set(collect_multiset(violations_df, "severity")) == {(3,), (4,), (5,)}


def annotation(det_index: int, *bbox: int) -> dict:
    return dict(
        zip(
            ANNOTATIONS_SCHEMA.names,
            (1, det_index, "No Helmet", 0.5, *bbox),
            strict=True,
        )
    )


def test_evidence_adds_only_red_outlines_and_yellow_captions(spark, tmp_path):
    # The second box is inverted, extends outside the image, and is drawn on a separate overlay.
    annotations = [annotation(0, 2, 2, 60, 20), annotation(5000, 10, 40, -8, 30)]
    images_df = make_df(
        spark,
        [make_picture(1), make_picture(2), make_picture(3, pixels=b"")],
        CAMERA_IMAGES,
    )
    annotated_rows = drawing.draw_annotations(
        images_df, make_df(spark, annotations, ANNOTATIONS_SCHEMA)
    ).collect()
    assert sorted((row.image_id, row.boxes) for row in annotated_rows) == [
        (1, 2),
        (2, 0),
    ]
    for row in annotated_rows:
        (tmp_path / str(row.image_id)).write_bytes(row.png)
    rendered = read_with_spark_reader(spark, tmp_path)
    assert np.array_equal(rendered["2"], make_solid_raster())

    expected = make_solid_raster()
    expected[2:21, 2:61] = expected[30:41, :11] = (255, 0, 0)
    expected[3:20, 3:60] = expected[31:40, :10] = GRAY
    caption_mask = (rendered["1"] == (255, 255, 0)).all(axis=2)
    assert np.array_equal(rendered["1"][~caption_mask], expected[~caption_mask])
    assert np.flatnonzero(caption_mask.any(axis=1)).tolist() == [
        *range(4, 9),
        *range(32, 37),
    ]
    assert np.array_equal(caption_mask[4:9, 4:8], drawing.GLYPHS["N"])
    assert np.array_equal(caption_mask[4:9, 52:56], drawing.GLYPHS["5"])


def test_box_exceeding_int32_range_is_drawn(spark):
    images_df = make_df(spark, [make_picture(1, make_solid_raster(RED))], CAMERA_IMAGES)
    detections_df = make_df(
        spark,
        make_detections(make_box("traffic light", -1e12, 5, 1e12, 20)),
        OBJECT_DETECTIONS,
    )
    (annotated_row,) = drawing.draw_annotations(
        images_df, find_annotations(images_df, detections_df)
    ).collect()
    assert annotated_row.boxes == 1
    assert (png.decode(annotated_row.png)[[5, 20]] == (255, 0, 0)).all()


def test_every_readable_image_is_rendered_with_all_annotations(spark, data_dir):
    expected_sql = f"""
        SELECT image_id, width, height, count(annotation)
        FROM camera_images LEFT JOIN ({cameras.ANNOTATION_BOXES_SQL}) USING (image_id)
        WHERE octet_length(pixels) = width * height * channels GROUP BY ALL"""
    annotated_rows = cameras.draw_annotated_images(spark, data_dir).collect()
    assert sorted(row[:4] for row in annotated_rows) == sorted(
        ask(data_dir, expected_sql)
    )
    assert all(
        png.decode(row.png).shape == (row.height, row.width, 3)
        for row in annotated_rows
    )
