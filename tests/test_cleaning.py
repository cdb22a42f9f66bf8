"""Tests for cleaning, source unions and calendar features, using handwritten rows."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from stopline.functions.labels import capitalized, location_key
from stopline.functions.timestamps import format_iso_time
from stopline.jobs.ingest import clean_feed, report_feed_quality
from stopline.operators.cleaning import clean
from stopline.operators.combining import align_to_schema, union_sources
from stopline.operators.features import with_calendar
from stopline.schemas import DETECTED_VIOLATIONS, RAW_VIOLATIONS, RECORD, TEXT_RECORD
from tests.awkward import EDGE_CASE_TIMESTAMPS
from tests.rows import (
    NOON,
    collect_multiset,
    collect_column,
    make_feed_row,
    make_df,
    make_record,
    make_store_row,
    collect_tuples,
    write_rows,
)


@pytest.fixture
def cleaned(spark):
    return lambda rows, **options: clean(
        make_df(spark, rows, RAW_VIOLATIONS), **options
    )


def test_violation_type_filter_requires_exact_match(cleaned):
    types = (
        "Speeding",
        "speeding",
        "Speeding ",
        "",
        None,
        "Unknown",
        "Wrong Lane",
        "Speeding",
    )
    valid_df = cleaned([make_feed_row(violation_type=name) for name in types])
    assert collect_column(valid_df, "violation_type") == [
        "Speeding",
        "Wrong Lane",
        "Speeding",
    ]


def test_null_type_is_kept_when_unknown_is_a_valid_type(cleaned):
    rows = [
        make_feed_row(violation_type=name) for name in (None, "Parking", "Speeding")
    ]
    valid_df = cleaned(rows, valid_types=["Unknown", "Parking"])
    assert collect_column(valid_df, "violation_type") == ["Unknown", "Parking"]


def test_null_severity_defaults_to_zero_and_out_of_range_values_are_kept(cleaned):
    rows = [make_feed_row(severity=severity) for severity in (None, -1, 99)]
    assert collect_column(cleaned(rows), "severity") == [0, -1, 99]


def test_unparseable_timestamp_becomes_null_and_row_is_kept(cleaned):
    rows = [make_feed_row(ts_text=text) for text in EDGE_CASE_TIMESTAMPS]
    assert collect_column(cleaned(rows), "ts") == [None] * len(EDGE_CASE_TIMESTAMPS)


def test_fractional_seconds_accept_one_to_six_digits(cleaned):
    rows = [
        make_feed_row(ts_text=f"2025-01-15 12:00:00.{digits}")
        for digits in ("5", "05", "000001")
    ]
    assert [ts.microsecond for ts in collect_column(cleaned(rows), "ts")] == [
        500000,
        50000,
        1,
    ]


def parse_with_strptime(text: str) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}", text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def test_fast_timestamp_parser_matches_strptime_reference(cleaned):
    # Fuzz the timestamps with fragments that a lenient parser would accept.
    rng = random.Random(6)
    fragments = (
        *"0123456789-+:. TZ\t\né٣",
        "",
        "",
        "UT",
        "GMT",
        "NZ",
        "+1",
        "-08:",
        "00",
        "000",
    )
    texts = []
    for _ in range(60_000):
        text = "2024-02-29 23:59:59.123456"[: rng.randint(19, 26)]
        for _ in range(rng.randint(1, 3)):
            start = min(rng.randrange(32), len(text))
            text = (
                text[:start] + rng.choice(fragments) + text[start + rng.randint(0, 1) :]
            )
        texts.append(text)
    parsed = (
        cleaned([make_feed_row(ts_text=text) for text in texts])
        .toArrow()["ts"]
        .to_pylist()
    )
    utc_timestamps = [ts and ts.replace(tzinfo=None) for ts in parsed]
    assert [
        text
        for text, ts in zip(texts, utc_timestamps)
        if ts != parse_with_strptime(text)
    ] == []
    assert 1000 < sum(map(bool, utc_timestamps)) < 50_000


def test_local_time_uses_offset_before_dst_transition(cleaned):
    ambiguous_ts = datetime(2024, 10, 27, 2, 30)
    nonexistent_ts = datetime(2025, 3, 30, 2, 30)
    rows = [make_feed_row(ts=ambiguous_ts), make_feed_row(ts=nonexistent_ts)]
    utc_timestamps = collect_column(cleaned(rows, zone="Europe/Berlin"), "ts")
    assert utc_timestamps == [
        ambiguous_ts.replace(hour=0),
        nonexistent_ts.replace(hour=1),
    ]


def test_clean_feed_rerun_overwrites_table(spark, tmp_path):
    raw_path = write_rows(
        tmp_path / "raw.parquet", [make_feed_row()] * 2, RAW_VIOLATIONS
    )
    assert clean_feed(spark, raw_path, f"{tmp_path}/cleaned").count() == 2
    assert clean_feed(spark, raw_path, f"{tmp_path}/cleaned").count() == 2
    assert clean_feed(spark, raw_path, f"{tmp_path}/cleaned", ["Parking"]).count() == 0


def test_dropped_rows_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_feed_row(violation_type=name) for name in (None, "Parking", "Speeding")
    ]
    raw_path = write_rows(tmp_path / "raw.parquet", rows, RAW_VIOLATIONS)
    report_df = report_feed_quality(spark, raw_path, f"{tmp_path}/dropped")
    assert collect_tuples(report_df, "received", "kept", "repeated_ids") == [(3, 1, 2)]
    dropped_rows = collect_multiset(
        spark.read.parquet(f"{tmp_path}/dropped"), "violation_type", "reason"
    )
    assert dropped_rows == {(None, "missing_type"): 1, ("Parking", "other_type"): 1}


def test_union_preserves_detector_violation_types_and_null_severity(spark, cleaned):
    detector_rows = [make_store_row(violation_type="Triple Riding", severity=None)] * 2
    combined_df = union_sources(
        cleaned([make_feed_row(severity=None)]),
        make_df(spark, detector_rows, DETECTED_VIOLATIONS),
    )
    assert dict(combined_df.dtypes)["severity"] == "int"
    assert collect_multiset(
        combined_df, "origin", "ts", "violation_type", "severity"
    ) == {
        ("feed", NOON, "Speeding", 0): 1,
        ("detector", NOON, "Triple Riding", None): 2,
    }


def test_align_to_schema_matches_by_name_adds_missing_and_drops_extra_columns(spark):
    drifted_df = spark.sql("SELECT 4L AS Severity, 'x' AS label, 'R1' AS violation_id")
    aligned_df = align_to_schema(drifted_df, TEXT_RECORD)
    assert aligned_df.schema.simpleString() == TEXT_RECORD.simpleString()
    assert collect_tuples(aligned_df) == [("R1", None, None, None, None, 4)]


def test_calendar_features_at_weekend_boundary(spark):
    timestamps = (
        datetime(2023, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 1, 1, 2, 59),
        None,
    )
    features_df = with_calendar(
        make_df(spark, [make_record(ts=ts) for ts in timestamps], RECORD).select("ts")
    )
    assert collect_tuples(features_df.drop("ts")) == [
        (date(2023, 12, 31), 23, 1, "Sun", "Sunday", 12, 2023, 21, "Weekend"),
        (date(2024, 1, 1), 2, 2, "Mon", "Monday", 1, 2024, 0, "Weekday"),
        (None,) * 9,
    ]


def test_iso_format_omits_fractional_seconds_only_when_zero(spark):
    df = make_df(
        spark, [make_record(), make_record(ts=NOON.replace(microsecond=500))], RECORD
    )
    texts = collect_column(df.select(format_iso_time(col("ts")).alias("text")), "text")
    assert texts == ["2025-01-15T12:00:00", "2025-01-15T12:00:00.000500"]


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (location_key, " Junction - 7_", "junction_7"),
        (location_key, "ÄUSSERE\tRING", "Äussere\tring"),
        (location_key, "_- ", None),
        (capitalized, "tRUCK and Van", "Truck and van"),
    ],
)
def test_label_normalization(spark, function, text, expected):
    assert collect_tuples(spark.range(1).select(function(lit(text)).alias("text"))) == [
        (expected,)
    ]
