"""Test that sketches, nearest neighbors and clusters stay within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from roadcast.operators.similarity import find_nearest_neighbors
from roadcast.plans.network import queries as network_queries
from tests import brute_force as plain
from tests.compare import run_sql_definition, collect_tuples
from tests.made_up import make_df


def assert_percentiles(values, estimates, rank_error):
    sorted_values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - rank_error) * len(values))
        max_rank = math.ceil((quantile + rank_error) * len(values))
        assert estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def assert_approximate_neighbors(rows, vectors, k):
    """Assert that (ID, rank, neighbor ID, distance) rows give k neighbors per point, correct distances and recall >= 0.85."""
    neighbors = defaultdict(list)
    all_vectors = np.array(list(vectors.values()))
    hits = []
    for point_id, rank, neighbor_id, distance in rows:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[point_id] - vectors[neighbor_id])
        )
        neighbors[point_id].append((distance, neighbor_id, rank))
    for point_id, vector in vectors.items():
        assert [rank for _, _, rank in sorted(neighbors[point_id])] == list(
            range(1, k + 1)
        )
        assert (
            len({point_id, *(neighbor_id for _, neighbor_id, _ in neighbors[point_id])})
            == k + 1
        )
        kth_distance = np.sort(np.linalg.norm(all_vectors - vector, axis=1))[k]
        hits += [
            distance <= kth_distance + 1e-9 for distance, _, _ in neighbors[point_id]
        ]
    assert np.mean(hits) >= 0.85


def test_similar_monitors(spark, data_dir):
    profiles = {}
    for monitor_id, buckets in plain.buckets(data_dir).groupby("monitor_id"):
        if len(buckets) >= 60:
            quarter_hour = (
                buckets.minute_ts.dt.hour * 4 + buckets.minute_ts.dt.minute // 15
            )
            speeds = (
                buckets.speed_sum.groupby(quarter_hour).sum()
                / buckets.vehicle_count.groupby(quarter_hour).sum()
            )
            profiles[monitor_id] = speeds.reindex(range(96), fill_value=60).to_numpy()
    assert_approximate_neighbors(
        collect_tuples(network_queries.similar_monitors(spark, data_dir)), profiles, 5
    )


def test_finds_neighbors_across_blocks_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    random_points = rng.normal(size=(20, 12))[rng.integers(20, size=2000)] + rng.normal(
        scale=0.7, size=(2000, 12)
    )
    vectors = {
        f"p{n}": vector
        for n, vector in enumerate(np.vstack([random_points, np.ones((1001, 12))]))
    }
    neighbors_df = find_nearest_neighbors(
        make_df(spark, vectors.items(), "id string, vector array<double>"),
        5,
        block_size=48,
    )
    assert_approximate_neighbors(
        collect_tuples(neighbors_df.select("id", "place", "other_id", "distance")),
        vectors,
        5,
    )


def test_raises_when_target_recall_is_not_reached(spark, monkeypatch):
    monkeypatch.setattr("roadcast.operators.similarity.MAX_PASSES", 1)
    vectors = {
        f"p{n}": vector
        for n, vector in enumerate(np.random.default_rng(4).normal(size=(900, 40)))
    }
    with pytest.raises(RuntimeError, match="recall"):
        find_nearest_neighbors(
            make_df(spark, vectors.items(), "id string, vector array<double>"),
            5,
            block_size=12,
        )


def test_returns_all_other_points_when_fewer_than_k(spark):
    vectors = {"a": np.array([0.0]), "b": np.array([1.0]), "c": np.array([-1.0])}
    neighbors_df = find_nearest_neighbors(
        make_df(spark, vectors.items(), "id string, vector array<double>"), 5
    )
    assert_approximate_neighbors(
        collect_tuples(neighbors_df.select("id", "place", "other_id", "distance")),
        vectors,
        2,
    )


def test_cluster_monitors(spark, data_dir):
    minutes = run_sql_definition("classify_minutes", data_dir).to_pandas()
    class_frequencies = pd.crosstab(
        minutes.monitor_id, minutes.speed_class, normalize="index"
    )
    shares = class_frequencies.reindex(columns=range(7), fill_value=0).to_numpy()
    rows = sorted(collect_tuples(network_queries.cluster_monitors(spark, data_dir)))
    monitors, actual_shares, clusters, distances = map(np.array, zip(*rows))
    assert list(monitors) == list(class_frequencies.index)
    assert np.allclose(actual_shares, shares)
    assert set(clusters) <= set(range(5))

    def get_centroid_distances(labels):
        centroids = np.array(
            [shares[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(shares[:, None] - centroids, axis=2)

    assert np.allclose(
        distances,
        get_centroid_distances(clusters)[
            np.arange(len(rows)), np.unique(clusters, return_inverse=True)[1]
        ],
    )
    assert (
        np.mean(np.isclose(distances, get_centroid_distances(clusters).min(axis=1)))
        >= 0.98
    )

    costs = []
    for seed in range(30):
        labels = np.random.default_rng(seed).integers(5, size=len(rows))
        for _ in range(30):
            labels = get_centroid_distances(labels).argmin(axis=1)
        costs.append((get_centroid_distances(labels).min(axis=1) ** 2).sum())
    assert (distances**2).sum() <= 2 * min(costs)

    rerun_rows = sorted(
        collect_tuples(network_queries.cluster_monitors(spark, data_dir))
    )
    assert [row[2] for row in rerun_rows] == list(clusters)
