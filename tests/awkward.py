"""Small synthetic tables that cover the edge cases allowed in the inputs.

Rows are sampled with a fixed seed from pools of edge values, on grids coarse enough that
timestamps, positions and box edges often tie. A third of the feed and store rows are duplicates of
a single row.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import numpy as np

from stopline.operators.cleaning import VALID_TYPES
from stopline.schemas import TEXT_RECORD
from stopline.sources.csv_drops import HEADER
from stopline.vision import png
from tests.rows import (
    NOON,
    make_box,
    make_solid_raster,
    make_feed_row,
    format_feed_timestamp,
    make_detections,
    make_picture,
    make_store_row,
    make_upload,
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        " padded ",
        "junction - a",
        "JUNCTION_A",
        "_-_",
        "null",
        "#1",
        "x" * 5000,
    ),
    *(
        'say "when", twice',
        '"',
        "back\\slash\\",
        "Caf\u00e9",
        "Cafe\u0301",
        "İ",
        "ｚ",
        "🚦",
    ),
    *("line\nbreak", "carriage\r\nreturn\r", "tab\tstop"),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "soon",
        "2025-01-15 12:00:00",
        "2025-01-15T12:00:00.5",
        "2025-01-15 12:00:00.",
    ),
    *(
        "2025-01-15 12:00:00.1234567",
        " 2025-01-15 12:00:00.1",
        "2025-01-15 12:00:00.1Z",
    ),
    *("2025-02-29 12:00:00.1", "2025-01-15 24:00:00.0", "2025-01-15 23:59:60.0"),
    *("2025-1-15 12:00:00.1", "0000-01-01 00:00:00.0"),
)
# Parseable but unlikely: short fractional seconds, and clocks that were reset or run far ahead.
RARE_TIMESTAMPS = (
    *("2025-01-15 12:00:00.5", "1969-12-31 23:59:59.9995", "1899-12-30 12:30:00.0"),
    *("0001-01-03 12:30:00.0", "9999-12-30 12:30:00.999999"),
)
# Boundaries of a week, a year and the winter slice, plus both daylight saving time transitions.
BOUNDARY_TIMESTAMPS = (
    *(datetime(2024, 10, 27, 2, 30), datetime(2024, 12, 1), datetime(2025, 1, 1)),
    *(datetime(2025, 2, 1), datetime(2025, 3, 17), datetime(2025, 3, 30, 2, 30)),
)
ARRIVAL_TIMES = (
    datetime(2025, 1, 31, 23, 45),
    datetime(2025, 3, 1),
    datetime(2025, 3, 25),
)
EDGE_CASE_FILE_NAMES = (
    "a+b %20 é.csv",
    "[x]=1:2.csv",
    "_hidden.csv",
    "plain.csv.gz",
    "in/folder",
    "",
)
EDGE_CASE_POSITIONS = (
    *(
        (None, None),
        (None, 1.0),
        (float("nan"), 1.0),
        (0.0, 0.0),
        (0.0, 1.0),
        (-0.0, 1.0),
    ),
    *((90.0, 180.0), (-90.0, -180.0), (999.0, 999.0)),
)
LABELS = (
    *["person"] * 6,
    *(
        "PERSON",
        " person",
        "helmet",
        "Helmet",
        "motorcycle",
        "Scooter",
        "MOPED",
        "motorbike",
    ),
    *("car", "tRUCK", "cart", "traffic light", "Red_Traffic_Signal", "vélo", ""),
)
# Colors on either side of each threshold in the red color check.
COLORS = (
    (220, 30, 30),
    (121, 90, 90),
    (120, 0, 0),
    (200, 170, 0),
    (200, 0, 170),
    (30, 220, 30),
)


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pictures = [generate_picture(rng, image_id) for image_id in (-1, *range(40), 2**62)]
    detections = [
        row
        for image_id in (-1, *range(3, 43), 2**62)
        for row in generate_detections(rng, image_id)
    ]
    return {
        "raw_violations": _add_duplicates(
            rng, [_random_feed_row(rng) for _ in range(1500)]
        ),
        "detected_violations": _add_duplicates(
            rng, [_random_store_row(rng) for _ in range(300)]
        ),
        "violation_csv_lines": _generate_csv_lines(rng),
        "image_uploads": _generate_uploads(),
        "photo_uploads": _generate_uploads(),
        "camera_images": pictures,
        "object_detections": detections,
        "light_reviews": _generate_reviews(rng, detections),
        "dashboard_views": [_random_view(rng, view_id) for view_id in range(30)],
    }


def generate_detections(
    rng: random.Random, image_id: int, num_boxes: int = 40
) -> list[dict]:
    """Generate one image's detections on a half-pixel grid.

    Includes zero-area, inverted, near-duplicate and exact duplicate boxes.
    """
    boxes = []
    for _ in range(num_boxes):
        conf = rng.choice((0.1, 0.25, 0.3, 0.349, 0.35, 0.5, 0.75, 0.9, 0.9, 0.9, 1.0))
        x, y = (rng.randrange(-4, 24) / 2 for _ in "xy")
        width, height = (rng.choice((-2, 0, 0.5, 1, 3, 4, 5, 8, 8, 12)) for _ in "xy")
        box = make_box(rng.choice(LABELS), x, y, x + width, y + height, conf=conf)
        if boxes and rng.random() < 0.3:
            box = rng.choice(boxes) | {"conf": conf}
            box |= {
                "x1": box["x1"] + rng.choice((0, 1)),
                "x2": box["x2"] + rng.choice((0, 1)),
            }
        boxes.append(box | {"detected_at": rng.choice(ARRIVAL_TIMES)})
    rows = make_detections(*boxes, image_id=image_id)
    return rows + rng.sample(rows, num_boxes // 10)


def generate_picture(rng: random.Random, image_id: int) -> dict:
    """Generate a small image of mixed colors, occasionally with missing or corrupt pixel data."""
    rgba = np.array(
        [[(*rng.choice(COLORS), 7) for _ in range(12)] for _ in range(9)], np.uint8
    )
    row = make_picture(
        image_id,
        rgba[:, :, : rng.choice((1, 3, 3, 4))],
        location=_random_location(rng),
        captured_at=_random_timestamp(rng),
        received_at=rng.choice(ARRIVAL_TIMES),
    )
    return row | {
        "pixels": _choose_with_edge_cases(
            rng, [row["pixels"]], (None, b"", row["pixels"] + b"\0")
        )
    }


def _choose_with_edge_cases(
    rng: random.Random, typical_values: object, edge_cases: tuple
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    hot_key_row = rows[0] | {
        "location": "Junction_A",
        "violation_type": "No Helmet",
        "severity": 4,
    }
    redelivered = [
        row | {"received_at": rng.choice(ARRIVAL_TIMES)} for row in rows[::10]
    ]
    return rows + redelivered + [hot_key_row] * (len(rows) // 2)


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=5 * rng.randint(-12, 12), microseconds=rng.choice((-1, 0, 0, 1))
    )
    return (
        rng.choice(BOUNDARY_TIMESTAMPS)
        + offset
        + timedelta(hours=_choose_with_edge_cases(rng, [0], range(24)))
    )


def _random_location(rng: random.Random) -> str | None:
    return _choose_with_edge_cases(
        rng, [f"Junction_{letter}" for letter in "AAAAAABBCDEFG"], EDGE_CASE_TEXTS
    )


def _random_feed_row(rng: random.Random) -> dict:
    position = (rng.randint(-9, 9) / 256, 11 + rng.randint(-9, 9) / 256)
    latitude, longitude = _choose_with_edge_cases(rng, [position], EDGE_CASE_POSITIONS)
    return make_feed_row(
        violation_id=_choose_with_edge_cases(
            rng, [f"R{rng.randrange(900)}"], (None, None, "", "#1", "r1")
        ),
        ts_text=_choose_with_edge_cases(
            rng,
            [format_feed_timestamp(_random_timestamp(rng))],
            EDGE_CASE_TIMESTAMPS + RARE_TIMESTAMPS,
        ),
        location=_random_location(rng),
        violation_type=_choose_with_edge_cases(
            rng, VALID_TYPES, (None, "", "Unknown", "speeding", "Speeding ")
        ),
        vehicle_type=_choose_with_edge_cases(
            rng, ("Car", "Bike", "Bus"), (None, "", "BIKE")
        ),
        severity=_choose_with_edge_cases(
            rng, range(1, 6), (None, None, 0, -1, 6, 2**31 - 1)
        ),
        latitude=latitude,
        longitude=longitude,
        received_at=rng.choice(ARRIVAL_TIMES),
    )


def _random_store_row(rng: random.Random) -> dict:
    return make_store_row(
        violation_id=f"{rng.randrange(200):08x}",
        ts=_random_timestamp(rng),
        location=_random_location(rng),
        violation_type=rng.choice(("No Helmet", "Triple Riding", "Red Light Jumping")),
        vehicle_type=rng.choice(("Motorbike", "Car", None)),
        severity=rng.choice((3, 4, 5, None)),
    )


def _random_csv_line(rng: random.Random) -> str:
    row = _random_feed_row(rng)
    row["severity"] = _choose_with_edge_cases(
        rng, [row["severity"]], ("3.0", " 3", "+3", "high", "99999999999")
    )
    values = [row[name] for name in TEXT_RECORD.names]
    fields = [
        "" if value is None else " ".join(str(value).splitlines()) for value in values
    ]
    fields = _choose_with_edge_cases(
        rng, [fields], (fields[:2], fields[:4], [*fields, ""], [*fields, "a", "b"])
    )
    buffer = io.StringIO()
    quoting = _choose_with_edge_cases(rng, [csv.QUOTE_MINIMAL], [csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return _choose_with_edge_cases(
        rng, [buffer.getvalue()], ("", " ", HEADER, ",,,,,", "R1;;A;Speeding;Car;3")
    )


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    line_counts = {"drop_1.csv": 200, "only header.csv": 0} | dict.fromkeys(
        EDGE_CASE_FILE_NAMES, 25
    )
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, num_lines in line_counts.items()
        for line_no, text in enumerate(
            [HEADER, *(_random_csv_line(rng) for _ in range(num_lines))], 1
        )
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_uploads() -> list[dict]:
    valid_png = png.encode(make_solid_raster())
    contents = (valid_png, valid_png, valid_png[:60], b"", None, b"no picture")
    return [
        make_upload(upload_id, content) for upload_id, content in enumerate(contents)
    ]


def _generate_reviews(rng: random.Random, detections: list[dict]) -> list[dict]:
    return [
        detection
        | {"review_id": review_id, "shows_red": rng.choice((True, False, None))}
        for review_id, detection in enumerate(
            rng.choices(detections, k=len(detections))
        )
    ]


def _random_view(rng: random.Random, view_id: int) -> dict:
    dates = (None, None, date(2024, 12, 1), date(2025, 1, 31), NOON.date())
    types = (*VALID_TYPES, "Triple Riding", "Parking", None)
    return {
        "view_id": view_id,
        "violation_types": rng.choices(types, k=rng.randrange(6)),
        "severity_min": rng.randint(1, 3),
        "severity_max": rng.randint(2, 5),
        "date_from": rng.choice(dates),
        "date_to": rng.choice(dates),
        "top_n": rng.choice((3, 5, 20)),
    }
