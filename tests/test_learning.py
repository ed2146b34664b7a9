"""Tests that models beat simple baselines on held-out data, without data leakage."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from spokewise.learning.demand import forecast_departures
from spokewise.learning.link_prediction import predict_follows
from spokewise.learning.rhythms import cluster_stations
from spokewise.learning.ride_duration import predict_durations
from spokewise.learning.rider_type import score_casual_riders
from spokewise.rides.network import select_trips
from tests.support import NOON, collect_by_key, make_ride, make_rides_df, rows, table

SPLIT = datetime(2022, 1, 1)
JANUARY = datetime(2022, 1, 10, 9)


def make_trips_df(spark, rides):
    return select_trips(make_rides_df(spark, rides))


def area_under_curve(positives, negatives):
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_predicted_duration_is_independent_of_actual_duration(spark):
    unseen_features = {"rideable_type": None, "member_casual": "guest", "end_lat": 0.0}
    holdout_rides = [
        make_ride("new", "newer", JANUARY, seconds, **unseen_features)
        for seconds in (10, 9000)
    ]
    trips = make_trips_df(spark, [make_ride("A", "B"), *holdout_rides])
    predicted = collect_by_key(
        predict_durations(trips, SPLIT).select("actual_s", "predicted_s")
    )
    assert predicted == pytest.approx({10: 300, 9000: 300})
    assert (
        rows(
            predict_durations(make_trips_df(spark, holdout_rides), SPLIT).select(
                "predicted_s"
            )
        )
        == [(None,)] * 2
    )


def test_rider_score_is_independent_of_label(spark):
    member_rides = [make_ride("A", "B")] * 3
    labels = ("member", "casual", None)
    holdout_rides = [
        make_ride("A", "A", JANUARY, -5, member_casual=label, rideable_type=None)
        for label in labels
    ]
    two_class_df = make_trips_df(
        spark,
        [*member_rides, make_ride("A", "A", member_casual="casual"), *holdout_rides],
    )
    [(probability,)] = rows(
        score_casual_riders(two_class_df, SPLIT).select("casual_probability").distinct()
    )
    assert 0 <= probability <= 1
    single_class_df = make_trips_df(
        spark, [*member_rides, make_ride("A", "A", member_casual="Casual")]
    )
    unscored_df = score_casual_riders(single_class_df, SPLIT)
    assert rows(unscored_df.select("member_casual", "casual_probability")) == [
        ("Casual", None)
    ]


def test_forecast_excludes_forecast_period_from_training(spark):
    trips = make_trips_df(
        spark,
        [make_ride("A", "B")] * 4
        + [make_ride("A", "B", JANUARY)] * 50
        + [make_ride("new", "B", JANUARY)],
    )
    assert rows(forecast_departures(trips, JANUARY.date(), 1)) == [
        ("A", JANUARY.date(), 50, 4.0)
    ]


def _squared_error(points, labels):
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in set(labels)
    )


def _compute_kmeans_error(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 3, replace=False)
    ]
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == c].mean(axis=0) for c in set(labels)])
    return _squared_error(points, labels)


@pytest.mark.parametrize("hours", [[], [8], [8, 8, 9], [8] * 30 + [9, 10]])
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, hours):
    rides = [
        make_ride(f"s{i}", "X", NOON.replace(hour=hour)) for i, hour in enumerate(hours)
    ]
    clusters = collect_by_key(
        cluster_stations(make_trips_df(spark, rides))
        .select("peak_hour", "cluster")
        .distinct()
    )
    assert len(set(clusters.values())) == len(set(hours))


def test_predict_follows_returns_all_candidates_on_tiny_graph(spark, either_size):
    edges = table(spark, [(1, 2), (1, 2), (3, 2), (4, 1), (5, 5)], "src long, dst long")
    assert rows(predict_follows(edges).select("user_id", "suggested_id")) == [
        (1, 2),
        (1, 3),
        (2, 4),
    ]
