"""Graph analysis of the road network and metrics for improving monitor relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import network, profiles, sites, traffic
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.tables import SnapshotTable


def neighbor_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each target's speed with its listed monitors' speeds at lags of one, two and three minutes."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_feature_correlations(inputs.buckets, inputs.relations)


def suggest_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four nearby monitors that best predict each target's speed, to replace manual neighbor lists."""
    inputs = Inputs(spark, data_dir)
    return profiles.select_top_predictors(inputs.buckets, inputs.relations)


def relations_from_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and store each monitor's neighbor list from the road layout, and compare it with the configured list."""
    inputs = Inputs(spark, data_dir)
    relations_table = SnapshotTable(spark, new_output_path(spark, "relations"))
    derived_relations = relations_table.replace(
        sites.derive_relations(inputs.table("monitor_sites"))
    )
    return sites.compare_relations(derived_relations, inputs.relations)


def similar_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitor's approximate top five matches by daily profile, regardless of location."""
    return profiles.find_similar_monitors(Inputs(spark, data_dir).buckets)


def cluster_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitors by speed class distribution into five road types, each of which could share a model."""
    return profiles.cluster_by_class_shares(Inputs(spark, data_dir).buckets)


def relation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network, which can be trained and served independently."""
    return network.find_network_components(Inputs(spark, data_dir).relations)


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion episodes across linked monitors into traffic jams, with their origin, extent and duration."""
    inputs = Inputs(spark, data_dir)
    return network.cluster_congestion_episodes(
        traffic.find_congestion_episodes(inputs.buckets), inputs.relations
    )


def jam_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the direction and speed of congestion propagation on each link, to identify early-warning monitors."""
    inputs = Inputs(spark, data_dir)
    return network.compute_congestion_propagation(
        traffic.detect_state_changes(inputs.buckets), inputs.relations
    )


def nearest_served_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitor's nearest target with a usable model, whose forecast can be used as a fallback."""
    inputs = Inputs(spark, data_dir)
    return network.find_nearest_served_targets(inputs.relations, inputs.served_targets)


def fill_gaps_from_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds from linked monitors in the same minute, as an improvement over a constant fill value."""
    inputs = Inputs(spark, data_dir)
    return network.impute_missing_speeds(inputs.buckets, inputs.relations)
