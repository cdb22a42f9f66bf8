"""Apply the camera rules to two input streams: images and their detections."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from stopline.operators.hints import with_join_hint
from stopline.schemas import (
    CAMERA_IMAGES,
    FINDING,
    LONG,
    OBJECT_DETECTIONS,
    STRING,
    build_schema,
)
from stopline.sources.files import FILES_PER_BATCH
from stopline.sources.parquet import read_files
from stopline.sources.tables import with_image_block
from stopline.sources.versioned import VersionedTable
from stopline.sources.workspace import Stage, scratch_tables
from stopline.streaming.live import StreamingTable, micro_batch_id, read_parquet_stream
from stopline.vision.boxes import CONFIDENCE_THRESHOLD, filter_by_confidence
from stopline.vision.rules import find_violations

# Each row holds either a detection or an image's source file (picture_file); the rest is null.
ARRIVALS_SCHEMA = build_schema(OBJECT_DETECTIONS, picture_file=STRING, image_block=LONG)
# Each image check writes its findings plus a marker row with a null rule, in case there are none.
CHECKS_SCHEMA = build_schema(FINDING, checked_in=LONG, image_block=LONG)


class StreamingFindings(StreamingTable):
    """Keep rule findings up to date as images and detections arrive in any order.

    A late detection, such as a helmet, can invalidate a finding, and a stream-stream join cannot
    retract its output. All inputs are therefore stored, and each image affected by a batch is
    rechecked against all of its data. Checks are append-only; the latest one per image wins.

    Pixel data is read from the source file rather than copied, so that file must stay in the inbox
    for as long as more detections may arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        images_inbox: str,
        detections_inbox: str,
        output_path: str,
        threshold: float = CONFIDENCE_THRESHOLD,
    ):
        super().__init__(spark, output_path)
        self._pictures_inbox = images_inbox
        self._detections_inbox = detections_inbox
        self._threshold = threshold
        self._arrivals = VersionedTable(
            spark,
            f"{output_path}/arrivals",
            ARRIVALS_SCHEMA,
            "image_block",
            regroup=False,
        )
        self._checks = VersionedTable(
            spark, f"{output_path}/findings", CHECKS_SCHEMA, "image_block"
        )

    def read(self) -> DataFrame:
        """Return the findings from the latest check of each image."""
        latest = _get_latest_checks(self._checks.read())
        return latest.filter(col("rule_name").isNotNull()).select(*FINDING.names)

    def _writer(self) -> DataStreamWriter:
        images = read_parquet_stream(
            self.spark, self._pictures_inbox, CAMERA_IMAGES[:1]
        )
        images = images.select(
            "image_id", col("_metadata.file_path").alias("picture_file")
        )
        detections = read_parquet_stream(
            self.spark, self._detections_inbox, OBJECT_DETECTIONS
        )
        detections = filter_by_confidence(detections, self._threshold)
        arrivals = with_image_block(
            images.unionByName(detections, allowMissingColumns=True)
        )
        return arrivals.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Append arrivals, then checks. A retry skips any write that was already committed."""
        batch_id = micro_batch_id(batch_number)
        self._arrivals.append(batch_df, batch_id)
        with scratch_tables(self.spark, "checks") as stage:
            affected_images = stage(
                batch_df.select("image_id", "image_block").distinct()
            )
            block_counts = self._arrivals.partitions_of(affected_images)
            image_ids = with_join_hint(
                affected_images.select("image_id"), sum(block_counts.values())
            )
            arrivals = stage(
                self._arrivals.read(block_counts).join(
                    image_ids, "image_id", "left_semi"
                )
            )
            checks = affected_images.select("image_id")
            for findings in self._check(arrivals, image_ids, stage):
                checks = checks.unionByName(findings, allowMissingColumns=True)
            checks = with_image_block(checks).withColumn(
                "checked_in", lit(batch_number)
            )
            self._checks.append(checks.to(CHECKS_SCHEMA), batch_id)
        self._arrivals.compact(DataFrame.distinct)
        self._checks.compact(_get_latest_checks)

    def _check(
        self, arrivals: DataFrame, image_ids: DataFrame, stage: Stage
    ) -> Iterator[DataFrame]:
        """Yield findings for the images received so far, up to FILES_PER_BATCH files at a time."""
        is_image = col("picture_file").isNotNull()
        detections = arrivals.filter(~is_image).select(*OBJECT_DETECTIONS.names)
        files = arrivals.filter(is_image).select("picture_file").distinct()
        for file_batch in batched(files.toLocalIterator(), FILES_PER_BATCH):
            images = read_files(
                self.spark, (uri for (uri,) in file_batch), CAMERA_IMAGES
            )
            images = images.join(image_ids, "image_id", "left_semi")
            yield stage(find_violations(images, detections, self._threshold))


def _get_latest_checks(checks: DataFrame) -> DataFrame:
    markers = checks.filter(col("rule_name").isNull())
    latest = markers.groupBy("image_id").agg(F.max("checked_in").alias("checked_in"))
    return checks.join(latest, latest.columns, "left_semi")
