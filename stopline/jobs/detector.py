"""Camera pipeline: decode uploads, detect objects, apply violation rules and store the findings."""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from stopline.functions.geometry import CORNERS, round_corners_to_pixels
from stopline.operators.inspection import PREVIEW_ROWS, preview
from stopline.schemas import (
    CAMERA_IMAGES,
    DETECTOR_MODELS,
    FINDING,
    FINDING_KEY,
    IMAGE_UPLOADS,
    OBJECT_DETECTIONS,
)
from stopline.sources.detector_store import (
    ROWS_PER_FILE,
    Compaction,
    append_findings,
    read_store,
)
from stopline.sources.files import Files
from stopline.sources.parquet import empty_table, overwrite, read_parquet
from stopline.sources.tables import open_findings_table, with_image_block
from stopline.sources.versioned import in_partitions
from stopline.sources.workspace import materialize
from stopline.vision import drawing, inference, uploads
from stopline.vision.boxes import CONFIDENCE_THRESHOLD
from stopline.vision.rasters import (
    PORTIONED_FILES,
    small_arrow_batches,
    small_file_partitions,
)
from stopline.vision.rules import find_annotations, find_violations

KEPT = "kept"
INSERTED = "inserted"
DELETED = "deleted"


def process_uploads(
    spark: SparkSession,
    uploads_paths: Sequence[str],
    model_path: str,
    store_path: str,
    output_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    labels: Sequence[str] = (),
) -> int:
    """Run the full pipeline from uploads to the detector store; return the new violation count.

    Each uploads table is a separate source with its own ids, named after its file or directory.
    Its images, detections and evidence images are written under that name in `output_path`.
    Findings from all sources are written to `findings` with their bounding boxes, then added to
    the store in a single append.
    """
    sources = {PurePosixPath(path).stem: path for path in uploads_paths}
    if len(sources) < len(uploads_paths) or "findings" in sources:
        raise ValueError(
            "the tables of uploads need different names, other than findings"
        )
    findings_dfs = []
    for source, path in sources.items():
        source_dir = f"{output_path}/{source}"
        table_paths = f"{source_dir}/pictures", f"{source_dir}/detections"
        decode_uploads(spark, path, table_paths[0])
        detect_objects(
            spark, table_paths[0], model_path, table_paths[1], threshold, labels
        )
        write_evidence(spark, *table_paths, f"{source_dir}/evidence", threshold)
        images, detections = _read_images_and_detections(spark, *table_paths)
        boxes = detections.select(
            "image_id", "det_index", *round_corners_to_pixels(struct(*CORNERS))
        )
        violations = find_violations(images, detections, threshold, source)
        findings_dfs.append(
            violations.withColumn("source", lit(source)).join(boxes, boxes.columns[:2])
        )
    findings = overwrite(
        reduce(DataFrame.union, findings_dfs), f"{output_path}/findings"
    )
    return append_findings(findings, store_path)


def decode_uploads(
    spark: SparkSession,
    uploads_path: str,
    output_path: str,
    max_pixels: int = uploads.MAX_PIXELS,
) -> DataFrame:
    """Decode JPEG and PNG uploads into a table partitioned by status; return each upload's result.

    The status=ok partition is the image table for the other camera jobs. The remaining partitions
    quarantine rejected uploads, with the failure reason and the original bytes.
    """
    with small_arrow_batches(spark):
        decoded_df = uploads.decode(
            read_parquet(spark, uploads_path, IMAGE_UPLOADS), max_pixels
        )
        return _write_partitioned_by_status(decoded_df, output_path)


def import_pictures(
    spark: SparkSession, folder: str, output_path: str, location: str | None = None
) -> DataFrame:
    """Decode a directory of JPEG or PNG files from one location, in the same way as uploads."""
    with small_arrow_batches(spark):
        return _write_partitioned_by_status(
            uploads.decode_folder(spark, folder, location), output_path
        )


def detect_objects(
    spark: SparkSession,
    pictures_path: str,
    model_path: str,
    detections_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Run an ONNX object detector over all images and overwrite the detections table.

    `model_path` is either a models table, from which the highest model_id is used, or an .onnx
    file with class names given by `labels`. A model is required unless there are no images.
    """
    images = read_parquet(spark, pictures_path, CAMERA_IMAGES)
    detections = empty_table(spark, inference.CANDIDATES)
    if not images.isEmpty():
        detections = inference.detect(
            images, *_read_model(spark, model_path, labels), threshold
        )
    return overwrite(
        detections.withColumn("detected_at", current_timestamp()), detections_path
    )


def detect_violations(
    spark: SparkSession,
    pictures_path: str,
    detections_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Apply the no-helmet, triple-riding and red-light rules to images and their detections."""
    return find_violations(
        *_read_images_and_detections(spark, pictures_path, detections_path), threshold
    )


def append_detected(
    spark: SparkSession,
    pictures_path: str,
    detections_path: str,
    store_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> int:
    """Atomically append new findings to the detector store and return their count."""
    findings = detect_violations(spark, pictures_path, detections_path, threshold)
    return append_findings(findings, store_path)


def inspect_store(
    spark: SparkSession, store_path: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the detector store's earliest records, with its row and column counts."""
    return preview(read_store(spark, store_path), ["ts_text"], rows)


def compact_store(
    spark: SparkSession, store_path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the detector store's small files into a few per month while it remains online."""
    Compaction(spark, store_path).run(rows_per_file)


def reprocess_findings(
    spark: SparkSession,
    pictures_path: str,
    detections_path: str,
    findings_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Sync the stored findings with the current rule output; return each finding's outcome.

    Each finding is kept unchanged, inserted or deleted. Only image_block partitions with changes
    are rewritten, so merging the same findings again is a no-op.
    """
    table = open_findings_table(spark, findings_path)
    findings = detect_violations(spark, pictures_path, detections_path, threshold)
    diff_df = materialize(with_image_block(_compare_findings(table.read(), findings)))
    changed_partitions = table.partitions_of(diff_df.filter(col("outcome") != KEPT))
    if changed_partitions:
        should_write = in_partitions("image_block", changed_partitions) & (
            col("outcome") != DELETED
        )
        table.replace(changed_partitions, diff_df.filter(should_write))
    return diff_df.select(*FINDING_KEY.names, "outcome", "confidence")


def write_evidence(
    spark: SparkSession,
    pictures_path: str,
    detections_path: str,
    evidence_path: str,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Overwrite the evidence table with an annotated PNG of every readable image."""
    images, detections = _read_images_and_detections(
        spark, pictures_path, detections_path
    )
    annotations = find_annotations(images, detections, threshold)
    annotated_images = drawing.draw_annotations(images, annotations)
    with small_file_partitions(spark), small_arrow_batches(spark):
        return overwrite(annotated_images, evidence_path)


def _write_partitioned_by_status(decoded_df: DataFrame, path: str) -> DataFrame:
    result_columns = (
        "status",
        "file_format",
        "width",
        "height",
        *uploads.COLOR_SUM_COLUMNS,
        "reason",
    )
    written_df = overwrite(
        decoded_df, path, partition="status", options=PORTIONED_FILES
    )
    return written_df.select(col("image_id").alias("upload_id"), *result_columns)


def _read_model(
    spark: SparkSession, path: str, labels: Sequence[str]
) -> tuple[bytes, Sequence[str]]:
    if path.endswith(".onnx"):
        return Files(spark, path).read_bytes(path), labels
    latest_model = (
        read_parquet(spark, path, DETECTOR_MODELS).orderBy(desc("model_id")).first()
    )
    if latest_model is None:
        raise ValueError(f"{path} holds no model")
    return bytes(latest_model.content), latest_model.class_names


def _read_images_and_detections(
    spark: SparkSession, pictures_path: str, detections_path: str
) -> tuple[DataFrame, DataFrame]:
    images = read_parquet(spark, pictures_path, CAMERA_IMAGES)
    return images, read_parquet(spark, detections_path, OBJECT_DETECTIONS)


def _compare_findings(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    join_keys = FINDING_KEY.names
    finding_struct = struct(*FINDING.names)
    joined_df = existing_df.select(*join_keys, finding_struct.alias("old")).join(
        new_df.select(*join_keys, finding_struct.alias("new")), join_keys, "full"
    )
    outcome = when(isnull("old"), INSERTED).when(isnull("new"), DELETED).otherwise(KEPT)
    merged_df = joined_df.select(
        coalesce("old", "new").alias("finding"), outcome.alias("outcome")
    )
    return merged_df.select("finding.*", "outcome")
