"""Tests that sketch estimates match exact values within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from stopline.operators import sketches
from stopline.plans import estimates
from stopline.plans.inputs import COMBINED_SQL, TIMED_FEED_SQL
from stopline.vision.monitoring import CONFIDENCE_QUANTILES
from tests.expected import ask
from tests.rows import collect_tuples


def assert_quantiles(
    row, sorted_values: list, quantiles: dict[str, float], rank_error: float
) -> None:
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)
    for name, quantile in quantiles.items():
        num_below = bisect_left(sorted_values, row[name])
        num_at_or_below = bisect_right(sorted_values, row[name])
        assert num_below < num_at_or_below
        assert num_below <= (quantile + rank_error) * len(sorted_values)
        assert num_at_or_below >= (quantile - rank_error) * len(sorted_values)


def test_approx_top_locations_within_error_bounds(spark, data_dir):
    sql = f"SELECT violation_type, location FROM {COMBINED_SQL} WHERE location IS NOT NULL"
    exact_counts = Counter(ask(data_dir, sql))
    type_totals = Counter(
        violation_type for violation_type, _ in exact_counts.elements()
    )
    estimated_rows = collect_tuples(estimates.approx_top_locations(spark, data_dir))
    for violation_type, location, estimate, type_total in estimated_rows:
        assert type_total == type_totals[violation_type]
        assert (
            exact_counts[violation_type, location]
            >= 0.005 * type_total
            >= abs(estimate - exact_counts[violation_type, location])
        )
    heavy_hitters = {
        key
        for key, total in exact_counts.items()
        if total >= 0.01 * type_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimated_rows}


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    location = when(row_id % 100 == 0, "1%").when(row_id % 250 == 1, "0.4%")
    records_df = spark.range(200_000).select(
        lit("Speeding").alias("violation_type"),
        location.otherwise(row_id.cast("string")).alias("location"),
    )
    heavy_hitters = collect_tuples(
        sketches.find_heavy_hitter_locations(records_df), "location", "estimated_total"
    )
    assert heavy_hitters == [("1%", pytest.approx(2000, abs=200))]


def test_approx_distinct_counts_within_error_bounds(spark, data_dir):
    exact_rows = ask(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT violation_id), count(DISTINCT location)
        FROM (SELECT *, unnest([event_date::VARCHAR, strftime(ts, '%Y-%m'), 'all']) AS period
              FROM {TIMED_FEED_SQL})
        GROUP BY ALL ORDER BY period""",
    )
    estimated_rows = sorted(
        collect_tuples(estimates.approx_distinct_violations(spark, data_dir))
    )
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_reporting_delay_quantiles_within_error_bounds(spark, data_dir):
    delay_expr = "floor((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT"
    sql = f"SELECT location, list_sort(list({delay_expr})) FROM {TIMED_FEED_SQL} GROUP BY ALL"
    delays_by_location = dict(ask(data_dir, sql))
    rows = estimates.approx_reporting_delay(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == {
        (name, len(v)): 1 for name, v in delays_by_location.items()
    }
    for row in rows:
        assert_quantiles(
            row, delays_by_location[row.location], sketches.DELAY_QUANTILES, 0.005
        )


def test_confidence_quantiles_within_error_bounds(spark, data_dir):
    sql = """SELECT lower(label), date_trunc('month', detected_at)::DATE, list_sort(list(conf))
        FROM (SELECT DISTINCT * FROM object_detections) GROUP BY ALL"""
    confidences_by_group = {
        (label, month): values for label, month, values in ask(data_dir, sql)
    }
    rows = estimates.approx_confidence_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(values), bisect_left(values, 0.35))
        for key, values in confidences_by_group.items()
    )
    for row in rows:
        assert_quantiles(row, confidences_by_group[row[:2]], CONFIDENCE_QUANTILES, 0.01)
