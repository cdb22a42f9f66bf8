"""Test model output invariants on every dataset and model accuracy on held-out sample rows."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import to_date

from stopline.learning import forecast, patrols, red_light
from stopline.plans import estimates, inputs
from stopline.plans.cameras import LIGHTS_SQL
from stopline.plans.estimates import FORECAST_FROM
from stopline.plans.inputs import (
    FEED_TIME_SQL,
    POINTS_SQL,
    TIMED_FEED_SQL,
    VALID_TYPE_SQL,
)
from stopline.schemas import LIGHT_REVIEWS, POSITION
from stopline.vision.lights import light_colors
from tests.expected import ask
from tests.rows import collect_multiset, collect_column, make_df, collect_tuples

TRAINS_SQL = (
    "coalesce(severity BETWEEN 1 AND 5 AND received_at < DATE '2025-03-01', false)"
)


def sum_squared_errors(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_location_clusters(spark, data_dir, sample_dir):
    shares_sql = ", ".join(
        f"avg((hour_window = {start})::INT)" for start in range(0, 24, 3)
    )
    sql = f"""SELECT location, count(*) AS total, {shares_sql} FROM {TIMED_FEED_SQL}
        WHERE location IS NOT NULL GROUP BY ALL HAVING total >= 30"""
    locations = sorted(ask(data_dir, sql))
    rows = sorted(collect_tuples(estimates.cluster_location_profiles(spark, data_dir)))
    assert [row[:2] for row in rows] == [row[:2] for row in locations]

    profiles = np.array([row[2:] for row in locations])
    clusters, distances = (
        np.array([row[col_index] for row in rows]) for col_index in (2, 3)
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[clusters], axis=1)
    )
    if data_dir == sample_dir:
        assert distances @ distances <= 0.3 * sum_squared_errors(profiles)


def test_patrol_bases(spark, data_dir):
    points = np.array(ask(data_dir, f"SELECT latitude, longitude FROM {POINTS_SQL}"))
    rows = sorted(collect_tuples(estimates.place_patrol_bases(spark, data_dir)))
    base_ids, latitudes, longitudes, totals, costs = zip(*rows)
    bases = list(zip(latitudes, longitudes))
    assert (base_ids, bases) == (tuple(range(1, 13)), sorted(bases))

    sq_distances = ((points[:, None] - np.array(bases)) ** 2).sum(axis=2)
    assert totals == tuple(np.bincount(sq_distances.argmin(axis=1)))
    assert costs == pytest.approx(
        tuple(np.bincount(sq_distances.argmin(axis=1), sq_distances.min(axis=1)))
    )
    assert sum(costs) <= 0.12 * sum_squared_errors(points)


def test_patrol_bases_are_independent_of_partitioning(spark, sample_dir):
    points_df = inputs.read_map_points(spark, sample_dir)
    baseline_df, repartitioned_df = (
        patrols.locate_patrol_bases(df) for df in (points_df, points_df.repartition(5))
    )
    assert collect_multiset(baseline_df.drop("squared_distance")) == collect_multiset(
        repartitioned_df.drop("squared_distance")
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost of standard k-means over 100 random initializations."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(100):
        centers = rng.choice(points, k, replace=False)
        for _ in range(8):
            sq_distances = np.abs(points[:, None] - centers) ** 2
            labels = sq_distances.argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean() for label in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("degrees", [2.0, 0.002], ids=["a region", "a few streets"])
def test_patrol_base_cost_is_close_to_best_kmeans_cost(spark, degrees):
    rng = np.random.default_rng(0)
    town_centers = rng.uniform(0, degrees, (40, 2))
    points = rng.normal(
        rng.choice(town_centers, 5000, p=rng.dirichlet([1] * 40)), degrees / 100
    )
    rows = [dict(zip(POSITION.names, point)) for point in points.tolist()]
    costs = collect_column(
        patrols.locate_patrol_bases(make_df(spark, rows, POSITION)), "squared_distance"
    )
    assert len(costs) == 12
    assert sum(costs) <= 1.1 * best_kmeans_cost(points @ (1, 1j), 12)


def test_one_base_per_distinct_position_when_fewer_than_k(spark):
    rows = [{"latitude": latitude, "longitude": 1.0} for latitude in (2.0, -3.0, 2.0)]
    bases = sorted(
        collect_tuples(patrols.locate_patrol_bases(make_df(spark, rows, POSITION)))
    )
    assert bases == [(1, -3.0, 1.0, 1, 0.0), (2, 2.0, 1.0, 2, 0.0)]


def test_forecast(spark, data_dir, sample_dir):
    sql = (
        f"SELECT location, event_date FROM {TIMED_FEED_SQL} WHERE location IS NOT NULL"
    )
    daily_counts = Counter(ask(data_dir, sql))
    train_counts = Counter(
        location for location, day in daily_counts.elements() if day < FORECAST_FROM
    )
    days = [FORECAST_FROM + timedelta(days=offset) for offset in range(14)]
    rows = estimates.forecast_location_counts(spark, data_dir).collect()
    assert sorted((row.location, row.event_date, row.actual) for row in rows) == sorted(
        (location, day, daily_counts[location, day])
        for location in train_counts
        for day in days
    )
    assert all(0 <= row.forecast < np.inf for row in rows)

    def predict_seasonal_naive(row) -> int:
        weeks_back = (row.event_date - FORECAST_FROM).days // 7 + 1
        return daily_counts[row.location, row.event_date - timedelta(weeks=weeks_back)]

    def loss(predict) -> float:
        return sum(
            (predict(row) - row.actual) ** 2 / train_counts[row.location]
            for row in rows
        )

    if data_dir == sample_dir:
        assert loss(lambda row: row.forecast) < loss(predict_seasonal_naive)
        actual_total = sum(row.actual for row in rows)
        assert sum(row.forecast for row in rows) == pytest.approx(
            actual_total, rel=0.35
        )


def test_future_records_do_not_leak_into_forecast(spark, sample_dir):
    records_df = inputs.read_timed_feed(spark, sample_dir)
    with_future, without_future = (
        collect_multiset(
            forecast.forecast_daily_counts(df, FORECAST_FROM).drop("actual")
        )
        for df in (
            records_df,
            records_df.filter(to_date("ts") < FORECAST_FROM).repartition(3),
        )
    )
    assert with_future == without_future


def test_severity_predictions(spark, data_dir, sample_dir):
    from_valid_sql = f"FROM raw_violations WHERE {VALID_TYPE_SQL}"
    columns = f"violation_id, {FEED_TIME_SQL}, location, violation_type, vehicle_type, severity"
    non_training_rows = ask(
        data_dir, f"SELECT {columns} {from_valid_sql} AND NOT {TRAINS_SQL}"
    )
    rows = estimates.predict_missing_severity(spark, data_dir).collect()
    assert Counter(row[:6] for row in rows) == Counter(non_training_rows)
    assert {row.predicted_severity for row in rows} <= {1, 2, 3, 4, 5}
    assert len({row[1:5] for row in rows}) == len({row[1:5] + row[6:] for row in rows})

    if data_dir == sample_dir:
        [(median,)] = ask(
            data_dir, f"SELECT median(severity) {from_valid_sql} AND {TRAINS_SQL}"
        )
        actual, predicted = np.array(
            [row[5:] for row in rows if row.severity in range(1, 6)]
        ).T
        assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()


def test_red_light_classifier(spark, data_dir, sample_dir):
    sql = f"""SELECT image_id, det_index, is_red, captured_at >= DATE '2025-02-01', red, green, blue
        FROM {LIGHTS_SQL} WHERE threshold_pct = 35"""
    lights = sorted(ask(data_dir, sql))
    rows = sorted(estimates.learn_red_light_test(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [light[:4] for light in lights]
    predictions_by_color = defaultdict(set)
    for row, light in zip(rows, lights):
        predictions_by_color[light[4:]].add(row.predicted_red)
    assert all(
        predictions in ({True}, {False})
        for predictions in predictions_by_color.values()
    )

    if data_dir == sample_dir:
        held_out = {row[:2]: row for row in rows if row.held_out}
        sql = "SELECT image_id, det_index, shows_red FROM light_reviews WHERE shows_red NOT NULL"
        labeled_rows = [
            (held_out[review[:2]], review[2])
            for review in ask(data_dir, sql)
            if review[:2] in held_out
        ]
        assert len(labeled_rows) >= 100
        model_errors = sum(row.predicted_red != label for row, label in labeled_rows)
        assert model_errors < sum(row.rule_red != label for row, label in labeled_rows)


def test_red_light_classifier_falls_back_to_rule_without_labels(spark, awkward_dir):
    lights_df = light_colors(*inputs.read_images_and_detections(spark, awkward_dir))
    predictions_df = red_light.predict_red(
        lights_df, make_df(spark, [], LIGHT_REVIEWS), FORECAST_FROM
    )
    assert set(collect_multiset(predictions_df, "rule_red", "predicted_red")) == {
        (True, True),
        (False, False),
    }
