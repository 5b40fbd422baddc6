"""Tests that joins relying on AQE to handle hot keys qualify for skew join optimization and lose no rows."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from roadcast.operators import (
    evaluation,
    features,
    forecasts,
    graph,
    network,
    profiles,
    traffic,
)
from roadcast.operators.relations import build_edges, get_target_monitor_pairs
from roadcast.operators.spans import ALL_TIME

N_TARGETS = 3000
# Disable automatic broadcast joins and lower the AQE thresholds so hot partitions in small tables count as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    for key, value in SKEW_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in SKEW_JOIN_CONF:
        spark.conf.unset(key)


@pytest.fixture
def relations(spark):
    """Return relations in which every target has monitor 0 as a neighbor, making it a hot key."""
    return spark.range(1, N_TARGETS + 1, 1, 8).selectExpr(
        "string(id) target_id", "array('0', string(id)) neighbors"
    )


@pytest.fixture
def buckets(spark):
    """Return two one-minute buckets for each monitor."""
    key_exprs = [
        "string(id div 2) monitor_id",
        "timestamp(600 + id % 2 * 60) minute_ts",
    ]
    value_exprs = ["id speed_sum", "1L vehicle_count", "double(id) mean_speed"]
    return spark.range(0, 2 * N_TARGETS + 2, 1, 8).selectExpr(*key_exprs, *value_exprs)


@pytest.fixture
def cut_by(monkeypatch):
    """Capture DataFrames before a module truncates their lineage, which hides their joins from the final plan."""

    def spy_on(module, func_name):
        captured_dfs = []
        original_func = getattr(module, func_name)
        monkeypatch.setattr(
            module,
            func_name,
            lambda df, *args: captured_dfs.append(df.alias("seen"))
            or original_func(df, *args),
        )
        return captured_dfs

    return spy_on


def assert_skew_join_applied(df, expected_count):
    assert len(df.collect()) == expected_count
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    assert "skew=true" in plan.getvalue()


def test_samples_with_hot_monitor(buckets, relations):
    assert_skew_join_applied(features.samples(buckets, relations), 2 * N_TARGETS)


def test_serving_vectors_with_hot_monitor(buckets, relations):
    masks_df = forecasts.build_request_masks(
        relations.withColumn("forecast_ts", expr("timestamp(720)"))
    )
    assert_skew_join_applied(
        forecasts.serving_vectors(masks_df, buckets, relations), N_TARGETS
    )


def test_corridor_aggregation_with_hot_monitor(buckets, relations):
    assert_skew_join_applied(
        traffic.aggregate_corridors(buckets, relations), 2 * N_TARGETS
    )


def test_lag_correlations_with_hot_monitor(buckets, relations):
    assert_skew_join_applied(
        profiles.compute_lag_correlations(
            get_target_monitor_pairs(relations), buckets, [1]
        ),
        2 * N_TARGETS,
    )


def test_request_validation_with_hot_target(spark, relations):
    request_exprs = [
        "id request_id",
        "string(if(id % 2 = 0, 1, id % 3000)) target_id",
        "'2024-03-01 00:00' request_time",
    ]
    assert_skew_join_applied(
        forecasts.validate(
            spark.range(0, 20_000, 1, 8).selectExpr(*request_exprs), relations
        ),
        20_000,
    )


def test_congestion_propagation_with_hot_monitor(buckets, relations):
    assert_skew_join_applied(
        network.compute_congestion_propagation(
            buckets.withColumn("is_onset", lit(True)), relations
        ),
        2 * N_TARGETS,
    )


def test_episode_clustering_with_hot_monitor(buckets, relations, cut_by):
    captured_dfs = cut_by(graph, "staged_with_count")
    assert (
        network.cluster_congestion_episodes(
            traffic.find_congestion_episodes(
                buckets.withColumn("mean_speed", lit(5.0))
            ),
            relations,
        ).count()
        == 1
    )
    assert_skew_join_applied(captured_dfs[0], N_TARGETS)


def test_speed_imputation_with_hot_monitor(buckets, relations, cut_by):
    captured_dfs = cut_by(network, "checkpointed")
    assert (
        network.impute_missing_speeds(
            buckets.filter("monitor_id = '0'"), relations
        ).count()
        == 2 * N_TARGETS
    )
    assert_skew_join_applied(captured_dfs[1], 2 * N_TARGETS)


def test_seed_propagation_with_hot_monitor(spark, relations, cut_by):
    captured_dfs = cut_by(graph, "staged_with_count")
    seeds_df = spark.range(2).selectExpr("string(id) node", "id value")
    graph.propagate_from_seeds(
        seeds_df, build_edges(relations), F.min("value").alias("value")
    )
    assert_skew_join_applied(captured_dfs[1], N_TARGETS - 1)


def test_candidate_monitors_with_identical_neighbor_lists(relations):
    assert_skew_join_applied(
        profiles.find_candidate_monitors(
            relations.withColumn("neighbors", array(lit("0")))
        ),
        N_TARGETS,
    )


def test_model_version_ranking_with_hot_target(spark, buckets, relations, cut_by):
    captured_dfs = cut_by(evaluation, "checkpointed")
    target_expr = "string(if(id % 2 = 0, 1, id % 3000)) target_id"
    model_exprs = [
        "id model_id",
        target_expr,
        "timestamp(id) trained_at",
        "0.9D accuracy",
        "array_repeat(0D, 36) weights",
    ]
    models_df = spark.range(0, 6000, 1, 8).selectExpr(*model_exprs)
    evaluation.rank_versions(
        features.sample_grids(buckets, relations), ALL_TIME, models_df, relations
    )
    assert_skew_join_applied(captured_dfs[-1], 6000)
