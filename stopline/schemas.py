"""Explicit schemas. Reading with them avoids schema inference and pins the column types."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, then one nullable field per keyword."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw violation record from upstream, with its timestamp as an unparsed string.
TEXT_RECORD = build_schema(
    violation_id=STRING,
    ts_text=STRING,
    location=STRING,
    violation_type=STRING,
    vehicle_type=STRING,
    severity=INT,
)
# A parsed violation record, as used by the reports.
RECORD = build_schema(
    violation_id=STRING,
    ts=TIMESTAMP,
    location=STRING,
    violation_type=STRING,
    vehicle_type=STRING,
    severity=INT,
)
POSITION = build_schema(latitude=DOUBLE, longitude=DOUBLE)

RAW_VIOLATIONS = build_schema(TEXT_RECORD, POSITION, received_at=TIMESTAMP)
DETECTED_VIOLATIONS = build_schema(TEXT_RECORD[:-1], severity=LONG)
VIOLATION_CSV_LINES = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
)
IMAGE_UPLOADS = build_schema(
    upload_id=LONG,
    file_name=STRING,
    uploaded_at=TIMESTAMP,
    location=STRING,
    content=BINARY,
)
DETECTOR_MODELS = build_schema(
    model_id=LONG, class_names=ArrayType(STRING), content=BINARY
)
CAMERA_IMAGES = build_schema(
    image_id=LONG,
    captured_at=TIMESTAMP,
    received_at=TIMESTAMP,
    location=STRING,
    width=INT,
    height=INT,
    channels=INT,
    pixels=BINARY,
)
OBJECT_DETECTIONS = build_schema(
    image_id=LONG,
    det_index=INT,
    label=STRING,
    conf=DOUBLE,
    x1=DOUBLE,
    y1=DOUBLE,
    x2=DOUBLE,
    y2=DOUBLE,
    detected_at=TIMESTAMP,
)
LIGHT_REVIEWS = build_schema(
    review_id=LONG, image_id=LONG, det_index=INT, shows_red=BOOLEAN
)
DASHBOARD_VIEWS = build_schema(
    view_id=LONG,
    violation_types=ArrayType(STRING),
    severity_min=INT,
    severity_max=INT,
    date_from=DATE,
    date_to=DATE,
    top_n=INT,
)
COUNT_CUBE = build_schema(
    event_date=DATE,
    hour_of_day=INT,
    location=STRING,
    violation_type=STRING,
    severity=INT,
    total=LONG,
)
# A finding is one rule violation by one bounding box in one image.
FINDING_KEY = build_schema(image_id=LONG, rule_name=STRING, det_index=INT)
FINDING = build_schema(FINDING_KEY, RECORD, confidence=DOUBLE)
