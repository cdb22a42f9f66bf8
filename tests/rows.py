"""Test data builders and helpers. Row builders return default values that tests can override."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.functions.geometry import CORNERS
from stopline.plans.inputs import SCHEMAS, table_path

# A Wednesday.
NOON = datetime(2025, 1, 15, 12)
RED = (220, 30, 30)
GREEN = (30, 220, 30)
GRAY = (90, 90, 90)


def format_feed_timestamp(ts: datetime) -> str:
    """Format a timestamp in the raw feed's format."""
    return ts.isoformat(" ", "microseconds")


def make_record(**overrides: object) -> dict:
    """Build a cleaned violation record."""
    defaults = {
        "violation_id": "R1",
        "ts": NOON,
        "location": "A",
        "violation_type": "Speeding",
    }
    return defaults | {"vehicle_type": "Car", "severity": 3} | overrides


def make_feed_row(**overrides: object) -> dict:
    """Build a raw feed row, formatting `ts` as `ts_text`."""
    row = make_record(received_at=NOON, latitude=48.0, longitude=11.0) | overrides
    return {"ts_text": format_feed_timestamp(row.pop("ts"))} | row


def make_store_row(**overrides: object) -> dict:
    """Build a detector store row, formatting `ts` as `ts_text`."""
    row = make_record(violation_id="0a1b2c3d", violation_type="No Helmet") | overrides
    return {"ts_text": row.pop("ts").isoformat()} | row


def make_picture(
    image_id: int = 1, raster: np.ndarray | None = None, **overrides: object
) -> dict:
    """Build a camera image row from a height x width x channels array (solid gray by default)."""
    raster = make_solid_raster() if raster is None else raster
    dimensions = dict(zip(("height", "width", "channels"), raster.shape))
    defaults = {
        "image_id": image_id,
        "captured_at": NOON,
        "received_at": NOON,
        "location": "A",
    }
    return defaults | dimensions | {"pixels": raster.tobytes()} | overrides


def make_solid_raster(
    color: Sequence[int] = GRAY, width: int = 64, height: int = 48
) -> np.ndarray:
    """Build a pixel array filled with a single color."""
    return np.full((height, width, len(color)), color, np.uint8)


def make_box(label: str, *coords: float, conf: float = 0.9) -> dict:
    """Build a labeled bounding box without an `image_id` or `det_index`."""
    return {
        "label": label,
        "conf": conf,
        **dict(zip(CORNERS, map(float, coords), strict=True)),
    }


def make_detections(*boxes: dict, image_id: int = 1, first: int = 0) -> list[dict]:
    """Build one image's detection rows from `boxes`, with `det_index` starting at `first`."""
    return [
        {"image_id": image_id, "det_index": det_index, "detected_at": NOON} | box
        for det_index, box in enumerate(boxes, first)
    ]


def make_upload(upload_id: int, content: bytes | None) -> dict:
    """Build a row for an uploaded file."""
    defaults = {"file_name": "photo.jpg", "uploaded_at": NOON, "location": "A"}
    return defaults | {"upload_id": upload_id, "content": content}


def make_df(spark: SparkSession, rows: Sequence[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    """Write a Parquet file with timezone-naive timestamps, matching the upstream producers."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir`; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(Path(table_path(str(data_dir), name)), tables.get(name, ()), schema)
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column's values, preserving row order."""
    return [value for (value,) in collect_tuples(df, name)]


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet files under `directory`."""
    return set(directory.rglob("*.parquet"))
