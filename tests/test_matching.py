"""Test detector-to-feed record matching against a brute-force pairwise comparison."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from stopline.operators.matching import (
    SKEWED_SLOT_ROWS,
    DETECTOR_TO_FEED_TYPE,
    match_to_feed,
)
from stopline.schemas import RECORD
from tests.rows import NOON, collect_multiset, make_df, make_record, collect_tuples

MATCH_TOLERANCE = timedelta(seconds=300)
ONE_MICROSECOND = timedelta(microseconds=1)


def test_tolerance_is_inclusive_and_ties_break_by_timestamp_then_id(spark):
    offsets = {
        "R5": -MATCH_TOLERANCE - ONE_MICROSECOND,
        "R4": -MATCH_TOLERANCE,
        None: -MATCH_TOLERANCE,
        "R1": MATCH_TOLERANCE,
        "R0": MATCH_TOLERANCE + ONE_MICROSECOND,
    }
    detector_row = make_record(violation_type="No Helmet")
    feed_rows = [
        detector_row | {"violation_id": feed_id, "ts": NOON + offset}
        for feed_id, offset in offsets.items()
    ]
    matched_df = match_to_feed(
        make_df(spark, [detector_row, detector_row], RECORD),
        make_df(spark, feed_rows, RECORD),
    )
    assert collect_tuples(matched_df, "matches", "feed_id", "feed_ts") == [
        (3, "R4", NOON - MATCH_TOLERANCE)
    ]


@pytest.mark.parametrize("busy_rows", [SKEWED_SLOT_ROWS, 8, 1])
def test_matches_equal_brute_force_for_any_skew_threshold(spark, busy_rows):
    rng = random.Random(3)

    def make_random_records(violation_types: list[str]) -> list[dict]:
        return [
            make_record(
                violation_id=f"R{rng.randrange(50)}",
                ts=NOON
                + MATCH_TOLERANCE * rng.randrange(120) / 4
                + ONE_MICROSECOND * rng.randint(-1, 1),
                location=rng.choice(["A", "A", "a", None]),
                violation_type=rng.choice(violation_types),
            )
            for _ in range(400)
        ]

    detector_rows = make_random_records([*DETECTOR_TO_FEED_TYPE, "Red Light"])
    feed_rows = make_random_records([*DETECTOR_TO_FEED_TYPE.values(), "Speeding"])
    expected = set()
    for detector_row in detector_rows:
        candidates = [
            (
                abs(feed_row["ts"] - detector_row["ts"]),
                feed_row["ts"],
                feed_row["violation_id"],
            )
            for feed_row in feed_rows
            if detector_row["location"] is not None
            and feed_row["location"] == detector_row["location"]
            and feed_row["violation_type"]
            == DETECTOR_TO_FEED_TYPE.get(detector_row["violation_type"])
            and abs(feed_row["ts"] - detector_row["ts"]) <= MATCH_TOLERANCE
        ]
        if candidates:
            _, feed_ts, feed_id = min(candidates)
            expected.add(
                (
                    *(detector_row[name] for name in RECORD.names[:4]),
                    len(candidates),
                    feed_id,
                    feed_ts,
                )
            )
    input_dfs = make_df(spark, detector_rows, RECORD), make_df(spark, feed_rows, RECORD)
    assert collect_multiset(match_to_feed(*input_dfs, busy_rows=busy_rows)) == Counter(
        expected
    )
