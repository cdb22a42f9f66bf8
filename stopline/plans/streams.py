"""Queries that replay the input tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopline.functions.timestamps import parse_iso_time
from stopline.plans import inputs
from stopline.plans.cameras import DETECT_VIOLATIONS_JOB_SQL
from stopline.plans.dashboard import DEFAULT_SLICE_SQL
from stopline.plans.ingest import CSV_FIELDS_SQL
from stopline.plans.inputs import CLEANED_COLUMNS_SQL, TIMED_FEED_SQL, VALID_TYPE_SQL
from stopline.schemas import POSITION
from stopline.sources.workspace import new_scratch_path
from stopline.streaming.bursts import BurstAlerts
from stopline.streaming.counts import DashboardCounts, HourlyCounts
from stopline.streaming.detection import StreamingFindings
from stopline.streaming.hotspots import DailyHotspots
from stopline.streaming.ingest import CsvIngestStream, FeedDeduplicator
from stopline.streaming.replay import DEFAULT_DELIVERIES, Replay, run_replay


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Ingest CSV files as they land in a watched directory and return the cleaned records."""
    csv_replay = Replay.of_csv_lines(
        inputs.table(spark, data_dir, inputs.CSV_LINES_TABLE), deliveries
    )
    return run_replay(
        CsvIngestStream(
            spark, csv_replay.inbox, new_scratch_path(spark, "cleaned-drops")
        ),
        csv_replay,
    )


STREAM_CSV_INGEST_SQL = f"""
SELECT string_split(file_name, '/')[-1] AS file_name, {CLEANED_COLUMNS_SQL}
FROM {CSV_FIELDS_SQL} WHERE {VALID_TYPE_SQL}"""


def stream_drop_resent(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Deduplicate records resent in the feed and return the cleaned result."""
    feed_replay = _build_feed_replay(spark, data_dir, deliveries)
    return run_replay(
        FeedDeduplicator(
            spark, feed_replay.inbox, new_scratch_path(spark, "first-copies")
        ),
        feed_replay,
    )


STREAM_DROP_RESENT_SQL = f"""
WITH valid AS (
    SELECT violation_id, ts_text, location, violation_type, vehicle_type, severity
    FROM raw_violations WHERE {VALID_TYPE_SQL})
SELECT {CLEANED_COLUMNS_SQL}
FROM (SELECT DISTINCT * FROM valid WHERE violation_id IS NOT NULL
      UNION ALL FROM valid WHERE violation_id IS NULL)"""


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Count violations per hour and type, along with how many arrived over 24 hours late."""
    feed_replay = _build_feed_replay(spark, data_dir, deliveries)
    return run_replay(
        HourlyCounts(
            spark, feed_replay.inbox, new_scratch_path(spark, "hourly-counts")
        ),
        feed_replay,
    )


STREAM_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, violation_type, count(*) AS total,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late_total
FROM {TIMED_FEED_SQL} GROUP BY ALL"""


def stream_hotspots(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute daily hotspots incrementally as feed records arrive."""
    feed_replay = _build_feed_replay(spark, data_dir, deliveries)
    return run_replay(
        DailyHotspots(
            spark, feed_replay.inbox, new_scratch_path(spark, "daily-hotspots")
        ),
        feed_replay,
    )


STREAM_HOTSPOTS_SQL = f"""
SELECT *, avg(total) OVER (PARTITION BY event_date) AS mean_total
FROM (SELECT event_date, location, count(*) AS total FROM {TIMED_FEED_SQL} GROUP BY ALL)
QUALIFY total > mean_total"""


def stream_dashboard_counts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Compute dashboard counts by date, type and severity from the feed and detector streams."""
    feed_replay = _build_feed_replay(spark, data_dir, deliveries)
    detected_at = parse_iso_time(col("ts_text"))
    store_replay = Replay.of_rows(
        inputs.table(spark, data_dir, inputs.STORE_TABLE), detected_at, deliveries
    )
    output_path = new_scratch_path(spark, "dashboard-counts")
    return run_replay(
        DashboardCounts(spark, feed_replay.inbox, store_replay.inbox, output_path),
        feed_replay,
        store_replay,
    )


STREAM_DASHBOARD_COUNTS_SQL = f"""
SELECT event_date, violation_type, severity, count(*) FILTER (origin = 'feed') AS feed_total,
       count(*) FILTER (origin = 'detector') AS detector_total
FROM {DEFAULT_SLICE_SQL} GROUP BY ALL"""


def stream_location_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Sessionize violations by location and emit an alert for each session of ten or more."""
    feed_replay = _build_feed_replay(spark, data_dir, deliveries)
    return run_replay(
        BurstAlerts(spark, feed_replay.inbox, new_scratch_path(spark, "burst-alerts")),
        feed_replay,
    )


STREAM_LOCATION_BURSTS_SQL = f"""
WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY location ORDER BY ts) + INTERVAL 600 SECOND AS opens
    FROM {TIMED_FEED_SQL} WHERE location IS NOT NULL)
SELECT location, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS total,
       count(*) FILTER (severity IN (4, 5)) AS severe_total
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY ts) AS run FROM paused)
GROUP BY location, run HAVING total >= 10"""


def stream_detect_violations(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Update rule findings incrementally as images and detections arrive on separate streams."""
    images, detections = inputs.read_images_and_detections(spark, data_dir)
    images = Replay.of_rows(images, col("received_at"), deliveries)
    detections = Replay.of_rows(detections, col("detected_at"), deliveries)
    job = StreamingFindings(
        spark, images.inbox, detections.inbox, new_scratch_path(spark, "findings")
    )
    return run_replay(job, images, detections).drop("violation_id")


STREAM_DETECT_VIOLATIONS_SQL = (
    f"SELECT * EXCLUDE (violation_id) FROM ({DETECT_VIOLATIONS_JOB_SQL})"
)


def _build_feed_replay(spark: SparkSession, data_dir: str, deliveries: int) -> Replay:
    """Build a replay of the feed in arrival order, dropping coordinates since no streaming job reads them."""
    raw_df = inputs.table(spark, data_dir, inputs.RAW_TABLE).drop(*POSITION.names)
    return Replay.of_rows(raw_df, col("received_at"), deliveries)
