"""Decode image files for the detector, from an uploads table or a folder.

The PNG variant that the cameras produce is decoded directly from its row. JPEG and other PNG
variants go through Spark's image reader. That reader only accepts files, so tasks stage those
uploads in the shared folder in batches of bounded size.
"""

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    startswith,
    substring,
    substring_index,
    xxhash64,
)

from stopline.operators.hints import with_join_hint, repartition_if_needed
from stopline.schemas import BINARY, CAMERA_IMAGES, LONG, STRING, build_schema
from stopline.session import temporary_setting
from stopline.sources.files import Files
from stopline.sources.parquet import overwrite
from stopline.sources.workspace import scratch_folder, write_table
from stopline.vision import png
from stopline.vision.headers import JPEG_SIGNATURE, read_header, strip_color_profile
from stopline.vision.rasters import Rows, map_rows, to_rgb_array

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
TOO_LARGE = "too_large"
# Each image is a single row with three bytes per pixel, and a task holds several copies in memory.
MAX_PIXELS = 200_000_000
FILES_PER_LOT = 100_000
# Spark would start a task for every 32 small files, which costs more than decoding them.
READER_TASKS_PER_CORE = 2
# Unless codegen is disabled, the reader regenerates code for each file just to convert one row.
CODE_GENERATION_SETTING = "spark.sql.codegen.factoryMode"
PIXEL_DECODE_ERROR = "its pixel data can't be decoded"

COLOR_SUM_COLUMNS = ("red_sum", "green_sum", "blue_sum")
DECODED_UPLOADS_SCHEMA = build_schema(
    CAMERA_IMAGES,
    **dict.fromkeys(COLOR_SUM_COLUMNS, LONG),
    file_name=STRING,
    file_format=STRING,
    content=BINARY,
    reason=STRING,
    status=STRING,
)
METADATA_COLUMNS = ("image_id", "captured_at", "received_at", "location", "file_name")


def decode(uploads: DataFrame, max_pixels: int = MAX_PIXELS) -> DataFrame:
    """Decode uploads into the camera image schema, with a status based only on the file content.

    For readable images, the content is replaced by RGB pixels and per-channel sums, which help
    detect dark or blank frames. Other files retain their content for inspection and get a failure
    reason. Images above `max_pixels` are too_large; rerun them with a higher limit and more memory.
    """
    columns = (
        "upload_id",
        "uploaded_at",
        "uploaded_at",
        "location",
        "file_name",
        "content",
    )
    files = repartition_if_needed(
        uploads.select(*columns).toDF(*METADATA_COLUMNS, "content"), "image_id"
    )
    directly_decoded = map_rows(
        files.filter(~_needs_spark_reader()),
        lambda rows: _decode_png_files(_validate_files(rows, max_pixels)),
        DECODED_UPLOADS_SCHEMA,
    )
    decoded_batches = [
        _decode_with_spark_reader(batch, max_pixels)
        for batch in _iter_file_batches(files.filter(_needs_spark_reader()))
    ]
    return reduce(DataFrame.unionByName, decoded_batches, directly_decoded)


def decode_folder(spark: SparkSession, folder: str, location: str | None) -> DataFrame:
    """Apply `decode` to the JPEG and PNG files under `folder`.

    Each image's ID is a hash of its path, and its timestamp is the file's modification time.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        xxhash64("path").alias("upload_id"),
        col("modificationTime").alias("uploaded_at"),
        lit(location).cast("string").alias("location"),
        col("path").alias("file_name"),
        "content",
    )
    return decode(files)


def _needs_spark_reader() -> Column:
    """Return whether the file is a JPEG, or a PNG that is interlaced or has a bit depth below 8."""
    content = coalesce("content", lit(b""))
    bit_depth = substring(content, 25, 1)
    interlace_method = substring(content, 29, 1)
    is_unsupported_variant = (bit_depth < lit(b"\x08")) | (
        interlace_method == lit(b"\x01")
    )
    is_png = startswith(content, lit(png.SIGNATURE))
    return startswith(content, lit(JPEG_SIGNATURE)) | (is_png & is_unsupported_variant)


def _iter_file_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of about FILES_PER_LOT files, via partitioned scratch storage if several."""
    num_batches = math.ceil(files.count() / FILES_PER_LOT)
    if num_batches <= 1:
        yield from [files] * num_batches
        return
    with scratch_folder(files.sparkSession, "lots") as folder:
        partitioned = files.withColumn(
            "lot", pmod(xxhash64("image_id"), lit(num_batches))
        )
        partitioned = overwrite(partitioned, folder, partition="lot")
        for batch_id in range(num_batches):
            yield partitioned.filter(col("lot") == batch_id).drop("lot")


def _decode_with_spark_reader(batch: DataFrame, max_pixels: int) -> DataFrame:
    """Decode a batch with Spark's image reader. The join drops files staged by failed tasks."""
    spark = batch.sparkSession
    with scratch_folder(spark, "pictures") as scratch_dir:
        fs = Files(spark, scratch_dir)
        staging_dir = f"{scratch_dir}/files"
        fs.make_folder(staging_dir)
        staging_uri = fs.qualified(staging_dir)
        staged = map_rows(
            batch,
            lambda rows: _stage_files(_validate_files(rows, max_pixels), staging_uri),
            build_schema(DECODED_UPLOADS_SCHEMA, scratch_name=STRING),
        )
        staged = write_table(staged, scratch_dir)
        images = spark.read.load(staging_dir, "image", dropInvalid=True).select(
            substring_index("image.origin", "/", -1).alias("scratch_name"),
            "image.width",
            "image.height",
            col("image.nChannels").alias("channels"),
            col("image.data").alias("pixels"),
        )
        images = images.coalesce(
            READER_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        metadata = with_join_hint(
            staged.select("scratch_name", *METADATA_COLUMNS, "file_format")
        )
        decoded = map_rows(
            images.join(metadata, "scratch_name"),
            _convert_bgr_to_rgb,
            DECODED_UPLOADS_SCHEMA,
        )
        with temporary_setting(spark, CODE_GENERATION_SETTING, "NO_CODEGEN"):
            decoded = write_table(decoded)
        rejected = staged.join(decoded, "image_id", "left_anti").drop("file_format")
        rejected = rejected.fillna({"status": UNREADABLE, "reason": PIXEL_DECODE_ERROR})
        return decoded.unionByName(write_table(rejected.to(DECODED_UPLOADS_SCHEMA)))


def _validate_files(files: Rows, max_pixels: int) -> Rows:
    """Set file_format on files that pass validation, and a status and reason on the rest."""
    for file in files:
        if not file["content"]:
            yield file | {"status": EMPTY, "reason": "it has no bytes"}
            continue
        try:
            file_format, width, height = read_header(file["content"])
        except ValueError as error:
            yield file | {"status": UNREADABLE, "reason": str(error)}
            continue
        if width * height > max_pixels:
            reason = f"{width} x {height} is more than the limit of {max_pixels} pixels"
            yield file | {"status": TOO_LARGE, "reason": reason}
        else:
            yield file | {"file_format": file_format}


def _decode_png_files(files: Rows) -> Rows:
    for file in files:
        try:
            yield (
                file
                if "status" in file
                else file | _decoded_image_fields(png.decode(file["content"]))
            )
        except ValueError:
            yield file | {
                "status": UNREADABLE,
                "reason": PIXEL_DECODE_ERROR,
                "file_format": None,
            }


def _stage_files(files: Rows, folder_uri: str) -> Rows:
    fs, folder = FileSystem.from_uri(folder_uri)
    for file in files:
        if "status" not in file:
            file["scratch_name"] = uuid.uuid4().hex
            with fs.open_output_stream(f"{folder}/{file['scratch_name']}") as stream:
                stream.write(strip_color_profile(file["content"]))
        yield file


def _convert_bgr_to_rgb(pictures: Rows) -> Rows:
    """Convert the BGR pixels returned by Spark's image reader to RGB."""
    for picture in pictures:
        yield picture | _decoded_image_fields(to_rgb_array(picture)[:, :, ::-1])


def _decoded_image_fields(rgb: np.ndarray) -> dict:
    dimensions = dict(zip(("height", "width", "channels"), rgb.shape))
    channel_sums = dict(
        zip(COLOR_SUM_COLUMNS, rgb.sum(axis=0, dtype=np.int64).sum(axis=0).tolist())
    )
    return {
        "status": OK,
        "content": None,
        "pixels": rgb.tobytes(),
        **dimensions,
        **channel_sums,
    }
