"""Queries over camera images, object detections and the violations derived from them."""

from pyspark.sql import DataFrame, SparkSession

from stopline.functions.geometry import PIXEL_CORNERS
from stopline.jobs import detector
from stopline.plans import inputs
from stopline.plans.inputs import (
    DETECTIONS_TABLE,
    MODELS_TABLE,
    PHOTOS_TABLE,
    STORE_TABLE,
    UPLOADS_TABLE,
)
from stopline.schemas import FINDING
from stopline.sources.detector_store import read_store
from stopline.sources.parquet import read_parquet
from stopline.sources.workspace import new_scratch_path
from stopline.vision import boxes, lights, monitoring, riding, rules, suppression

STRICT_THRESHOLD = 0.5

# The subqueries below contain one row per bounding box and confidence threshold that it meets.
BOXES_SQL = """(
SELECT *, (x1 + x2) / 2 AS center_x, (y1 + y2) / 2 AS center_y,
       greatest(x2 - x1, 0) * greatest(y2 - y1, 0) AS area,
       round_even(x1, 0)::INT AS left_px, round_even(y1, 0)::INT AS top_px,
       round_even(x2, 0)::INT AS right_px, round_even(y2, 0)::INT AS bottom_px,
       CASE WHEN lower(label) IN ('person', 'helmet') THEN lower(label)
            WHEN lower(label) IN ('motorbike', 'motorcycle', 'scooter', 'moped') THEN 'motorcycle'
            WHEN lower(label) IN ('car', 'bus', 'truck', 'van') THEN 'car'
            WHEN label ILIKE '%traffic%' THEN 'traffic_light'
            ELSE 'other' END AS object_class
FROM (SELECT DISTINCT * EXCLUDE (detected_at), unnest([10, 25, 35, 50, 75]) AS threshold_pct
      FROM object_detections)
WHERE conf >= threshold_pct / 100)"""

SHARED_AREA_SQL = """(greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
                    * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0))"""

SAME_SCENE_SQL = "b.image_id = a.image_id AND b.threshold_pct = a.threshold_pct"

RIDERS_SQL = f"""(
FROM (SELECT *,
        (SELECT count(*) FROM {BOXES_SQL} AS b
         WHERE {SAME_SCENE_SQL} AND b.object_class = 'motorcycle'
           AND a.center_x BETWEEN b.x1 AND b.x2
           AND a.center_y BETWEEN b.y1 AND b.y2) AS motorcycles,
        (SELECT coalesce(max({SHARED_AREA_SQL}), 0) FROM {BOXES_SQL} AS b
         WHERE {SAME_SCENE_SQL} AND b.object_class = 'helmet') / greatest(area, 1) AS helmet_overlap
      FROM {BOXES_SQL} AS a WHERE object_class = 'person')
WHERE motorcycles > 0)"""

MOTORCYCLES_SQL = f"""(
SELECT *, (SELECT count(*) FROM {BOXES_SQL} AS b
           WHERE {SAME_SCENE_SQL} AND b.object_class = 'person'
             AND b.center_x BETWEEN a.x1 AND a.x2 AND b.center_y BETWEEN a.y1 AND a.y2) AS riders
FROM {BOXES_SQL} AS a WHERE object_class = 'motorcycle')"""

LIGHTS_SQL = f"""(
WITH placed AS (
    SELECT *, least(greatest(trunc((left_px + right_px) / 2), 0), width - 1)::INT AS pixel_x,
           least(greatest(trunc((top_px + bottom_px) / 2), 0), height - 1)::INT AS pixel_y,
           (pixel_y * width + pixel_x) * channels AS start,
           repeat(hex(pixels[start + 1:start + channels]), 3) AS color
    FROM {BOXES_SQL} JOIN camera_images USING (image_id)
    WHERE object_class = 'traffic_light' AND octet_length(pixels) = width * height * channels)
SELECT * EXCLUDE (pixels), try_cast('0x' || color[1:2] AS INT) AS red,
       try_cast('0x' || color[3:4] AS INT) AS green, try_cast('0x' || color[5:6] AS INT) AS blue,
       red > 120 AND red > green + 30 AND red > blue + 30 AS is_red
FROM placed)"""

RED_LIGHTS_SQL = f"""(
SELECT *, center_y AS light_y, count(*) OVER scene AS red_lights FROM {LIGHTS_SQL} WHERE is_red
WINDOW scene AS (PARTITION BY image_id, threshold_pct)
QUALIFY det_index = min(det_index) OVER scene)"""

JUMPERS_SQL = f"""(
SELECT a.*, upper(a.label[1]) || lower(a.label[2:]) AS vehicle_type,
       b.det_index AS light_index, a.y2 - b.light_y AS overshoot
FROM {BOXES_SQL} AS a JOIN {RED_LIGHTS_SQL} AS b ON {SAME_SCENE_SQL}
WHERE a.object_class IN ('motorcycle', 'car') AND a.y2 > b.light_y)"""

FINDINGS_SQL = f"""(
SELECT threshold_pct, image_id, rule_name, det_index,
       md5(concat_ws('|', image_id, rule_name, det_index))[:8] AS violation_id,
       captured_at AS ts, location, violation_type, vehicle_type, severity, conf AS confidence
FROM (SELECT threshold_pct, image_id, det_index, conf, 'no_helmet' AS rule_name,
             'No Helmet' AS violation_type, 'Motorbike' AS vehicle_type, 3 AS severity
      FROM {RIDERS_SQL} WHERE helmet_overlap <= 0.02 AND conf >= 0.35
      UNION ALL
      SELECT threshold_pct, image_id, det_index, conf, 'triple_riding',
             'Triple Riding', 'Motorbike', 4
      FROM {MOTORCYCLES_SQL} WHERE riders >= 3 AND conf >= 0.3
      UNION ALL
      SELECT threshold_pct, image_id, det_index, conf, 'red_light_jump',
             'Red Light Jumping', vehicle_type, 5
      FROM {JUMPERS_SQL} WHERE conf >= 0.25)
JOIN camera_images USING (image_id))"""


def decode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status, size and color sums; store images and quarantine the rest."""
    uploads_path = inputs.table_path(data_dir, UPLOADS_TABLE)
    decode_results = detector.decode_uploads(
        spark, uploads_path, new_scratch_path(spark, "decoded")
    )
    return decode_results.drop("file_format", "reason")


def import_photos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all JPEG and PNG variants and return each photo's status, format, size and color sums."""
    photos_path = inputs.table_path(data_dir, PHOTOS_TABLE)
    return detector.decode_uploads(
        spark, photos_path, new_scratch_path(spark, "photos")
    ).drop("reason")


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current model on the uploads and return each object's label, confidence and box."""
    scratch_dir = new_scratch_path(spark, "objects")
    models_path = inputs.table_path(data_dir, MODELS_TABLE)
    detector.decode_uploads(
        spark, inputs.table_path(data_dir, UPLOADS_TABLE), f"{scratch_dir}/pictures"
    )
    detections = detector.detect_objects(
        spark, f"{scratch_dir}/pictures", models_path, f"{scratch_dir}/detections"
    )
    return detections.drop("detected_at").withColumnRenamed("image_id", "upload_id")


def process_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both upload tables and return the stored violations with their bounding boxes."""
    uploads_paths = [
        inputs.table_path(data_dir, name) for name in (UPLOADS_TABLE, PHOTOS_TABLE)
    ]
    scratch_dir = new_scratch_path(spark, "uploads")
    models_path = inputs.table_path(data_dir, MODELS_TABLE)
    detector.process_uploads(
        spark, uploads_paths, models_path, f"{scratch_dir}/store", scratch_dir
    )
    findings = read_parquet(spark, f"{scratch_dir}/findings")
    findings = findings.select("source", *FINDING.names, *PIXEL_CORNERS)
    return findings.withColumnsRenamed(
        {"source": "upload_table", "image_id": "upload_id"}
    )


def confidence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw detections that meet the confidence threshold."""
    return boxes.filter_by_confidence(inputs.table(spark, data_dir, DETECTIONS_TABLE))


CONFIDENCE_FILTER_SQL = "SELECT * FROM object_detections WHERE conf >= 0.35"


def classify_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, center, area and integer pixel bounds of each confident detection."""
    return boxes.classify(inputs.table(spark, data_dir, DETECTIONS_TABLE))


CLASSIFY_DETECTIONS_SQL = f"""
SELECT image_id, det_index, object_class, center_x, center_y, area,
       left_px, top_px, right_px, bottom_px
FROM {BOXES_SQL} WHERE threshold_pct = 35"""


def suppress_overlapping_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate person and vehicle boxes using non-maximum suppression."""
    return suppression.suppress_duplicates(
        inputs.table(spark, data_dir, DETECTIONS_TABLE)
    )


SUPPRESS_OVERLAPPING_BOXES_SQL = f"""
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (
        PARTITION BY image_id, object_class ORDER BY conf DESC, det_index) AS turn
    FROM {BOXES_SQL} WHERE threshold_pct = 35 AND object_class IN ('person', 'motorcycle', 'car')),
rivaled AS (
    SELECT *, coalesce((
        SELECT list(b.det_index ORDER BY b.turn) FROM queue AS b
        WHERE b.image_id = a.image_id AND b.object_class = a.object_class AND b.turn < a.turn
          AND {SHARED_AREA_SQL} > (a.area + b.area - {SHARED_AREA_SQL}) / 2), []) AS rivals
    FROM queue AS a),
decided AS (
    SELECT image_id, det_index, object_class, turn,
           NULL::INT AS suppressed_by, [det_index] AS winners
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT box.image_id, box.det_index, box.object_class, box.turn,
           list_filter(rivals, lambda rival: list_contains(winners, rival))[1],
           CASE WHEN list_has_any(rivals, winners) THEN winners ELSE winners || [box.det_index] END
    FROM decided JOIN rivaled AS box USING (image_id, object_class)
    WHERE box.turn = decided.turn + 1)
SELECT image_id, det_index, object_class, suppressed_by IS NULL AS kept, suppressed_by
FROM decided"""


def sample_light_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The center pixel of every detected traffic light, and whether it is red."""
    return lights.light_colors(
        *inputs.read_images_and_detections(spark, data_dir)
    ).drop("captured_at")


SAMPLE_LIGHT_COLORS_SQL = f"""
SELECT image_id, det_index, pixel_x, pixel_y, red, green, blue, is_red
FROM {LIGHTS_SQL} WHERE threshold_pct = 35"""


def first_red_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first red light detected in each image and the stop line it defines."""
    return lights.find_first_red_lights(
        *inputs.read_images_and_detections(spark, data_dir)
    )


FIRST_RED_LIGHT_SQL = f"""
SELECT image_id, det_index, conf, light_y, red_lights
FROM {RED_LIGHTS_SQL} WHERE threshold_pct = 35"""


def red_light_jumpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles past a red light, with the light's index and the overshoot as evidence."""
    return lights.find_red_light_jumpers(
        *inputs.read_images_and_detections(spark, data_dir)
    )


RED_LIGHT_JUMPERS_SQL = f"""
SELECT image_id, det_index, vehicle_type, conf, light_index, overshoot
FROM {JUMPERS_SQL} WHERE threshold_pct = 35"""


def rider_helmet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return motorcycle riders and flag those without an overlapping helmet detection."""
    return riding.check_helmets(inputs.table(spark, data_dir, DETECTIONS_TABLE))


RIDER_HELMET_CHECK_SQL = f"""
SELECT image_id, det_index, conf, motorcycles, helmet_overlap, helmet_overlap <= 0.02 AS no_helmet
FROM {RIDERS_SQL} WHERE threshold_pct = 35"""


def motorcycle_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders on each motorcycle and flag triple riding."""
    return riding.count_riders_per_motorcycle(
        inputs.table(spark, data_dir, DETECTIONS_TABLE)
    )


MOTORCYCLE_OCCUPANCY_SQL = f"""
SELECT image_id, det_index, conf, riders, riders >= 3 AS is_triple_riding
FROM {MOTORCYCLES_SQL} WHERE threshold_pct = 35"""


def detect_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect no-helmet, triple-riding and red-light violations in all images."""
    return detector.detect_violations(
        spark, *inputs.image_and_detection_paths(data_dir)
    )


DETECT_VIOLATIONS_JOB_SQL = f"""
SELECT * EXCLUDE (threshold_pct) FROM {FINDINGS_SQL} WHERE threshold_pct = 35"""


def violations_without_extra_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect violations after deduplicating boxes with non-maximum suppression."""
    images, detections = inputs.read_images_and_detections(spark, data_dir)
    return rules.find_violations(
        images, suppression.drop_suppressed_detections(detections)
    )


VIOLATIONS_WITHOUT_EXTRA_BOXES_SQL = f"""
WITH remaining AS (
    FROM object_detections
    ANTI JOIN (FROM ({SUPPRESS_OVERLAPPING_BOXES_SQL}) WHERE NOT kept) USING (image_id, det_index))
FROM (WITH object_detections AS (FROM remaining) {DETECT_VIOLATIONS_JOB_SQL})"""


def annotation_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled bounding boxes to draw for each image's violations and red light."""
    return rules.find_annotations(*inputs.read_images_and_detections(spark, data_dir))


ANNOTATION_BOXES_SQL = f"""
SELECT image_id, det_index, annotation, left_px, top_px, right_px, bottom_px, conf
FROM (SELECT threshold_pct, image_id, det_index,
             replace(violation_type, 'Jumping', 'Jump') AS annotation
      FROM {FINDINGS_SQL}
      UNION ALL
      SELECT threshold_pct, image_id, det_index, 'Traffic Light (Red)' FROM {RED_LIGHTS_SQL})
JOIN {BOXES_SQL} USING (threshold_pct, image_id, det_index)
WHERE threshold_pct = 35"""


def draw_annotated_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an annotated PNG copy of each readable image as evidence."""
    evidence_path = new_scratch_path(spark, "evidence")
    return detector.write_evidence(
        spark, *inputs.image_and_detection_paths(data_dir), evidence_path
    )


def append_detected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the violations from all images to a copy of the detector store and return it."""
    store_path = inputs.copy_detector_store(spark, data_dir)
    detector.append_detected(
        spark, *inputs.image_and_detection_paths(data_dir), store_path
    )
    return read_store(spark, store_path)


APPEND_DETECTED_JOB_SQL = f"""
SELECT * FROM detected_violations
UNION ALL
SELECT violation_id,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') || if(epoch_us(ts) % 1000000 = 0, '', strftime(ts, '.%f')),
       location, violation_type, vehicle_type, severity
FROM ({DETECT_VIOLATIONS_JOB_SQL})"""


def inspect_detected_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the detector store, with its row and column counts."""
    return detector.inspect_store(spark, inputs.table_path(data_dir, STORE_TABLE))


INSPECT_DETECTED_STORE_SQL = """
SELECT (row_number() OVER (ORDER BY ts_text, violation_id, location NULLS FIRST, violation_type,
                                    vehicle_type NULLS FIRST, severity NULLS FIRST))::INT AS row_no,
       *, count(*) OVER () AS row_count, 6 AS column_count
FROM detected_violations QUALIFY row_no <= 5"""


def reprocess_detected_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the rules at a stricter threshold and mark each finding kept, deleted or inserted."""
    paths = (
        *inputs.image_and_detection_paths(data_dir),
        new_scratch_path(spark, "findings"),
    )
    detector.reprocess_findings(spark, *paths)
    return detector.reprocess_findings(spark, *paths, STRICT_THRESHOLD)


REPROCESS_DETECTED_STORE_SQL = f"""
SELECT image_id, rule_name, det_index,
       CASE WHEN count(*) = 2 THEN 'kept'
            WHEN max(threshold_pct) = 35 THEN 'deleted' ELSE 'inserted' END AS outcome,
       confidence
FROM {FINDINGS_SQL} WHERE threshold_pct IN (35, 50) GROUP BY ALL"""


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations each rule would report at five confidence thresholds."""
    return monitoring.sweep_thresholds(
        *inputs.read_images_and_detections(spark, data_dir)
    )


CONFIDENCE_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold_pct, rule_name, count(image_id) AS violations, count(DISTINCT image_id) AS images
FROM (SELECT *, unnest(['no_helmet', 'triple_riding', 'red_light_jump']) AS rule_name
      FROM (SELECT unnest([10, 25, 35, 50, 75]) AS threshold_pct))
LEFT JOIN {FINDINGS_SQL} USING (threshold_pct, rule_name)
GROUP BY ALL"""


def helmet_compliance_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of riders wearing a helmet per location and month."""
    return monitoring.helmet_compliance(
        *inputs.read_images_and_detections(spark, data_dir)
    )


HELMET_COMPLIANCE_BY_LOCATION_SQL = f"""
SELECT location, date_trunc('month', captured_at)::DATE AS month_start,
       count(DISTINCT image_id) AS images, count(*) AS riders,
       count(*) FILTER (no_helmet) AS without_helmet, avg((NOT no_helmet)::INT) AS compliance
FROM ({RIDER_HELMET_CHECK_SQL}) JOIN camera_images USING (image_id) GROUP BY ALL"""


def detector_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unreadable and empty images, detections and violations per day and location."""
    return monitoring.daily_detection_stats(
        *inputs.read_images_and_detections(spark, data_dir)
    )


DETECTOR_DAILY_YIELD_SQL = f"""
SELECT captured_at::DATE AS capture_date, location, count(*) AS images,
       count(*) FILTER (octet_length(pixels) IS DISTINCT FROM width * height * channels)
           AS unreadable_images,
       coalesce(sum(seen), 0)::BIGINT AS detections, count(*) - count(seen) AS empty_images,
       coalesce(sum(found), 0)::BIGINT AS violations, count(found) AS violating_images
FROM camera_images
LEFT JOIN (SELECT image_id, count(*) AS seen FROM ({CLASSIFY_DETECTIONS_SQL}) GROUP BY ALL)
    USING (image_id)
LEFT JOIN (SELECT image_id, count(*) AS found FROM ({DETECT_VIOLATIONS_JOB_SQL}) GROUP BY ALL)
    USING (image_id)
GROUP BY ALL"""
