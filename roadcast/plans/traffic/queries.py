"""Reports for road operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import seasons, sites, traffic
from roadcast.sources.inputs import Inputs


def speed_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each monitor's traffic by quarter hour, hour and day, weighting speeds by vehicle count."""
    return traffic.compute_rollups(Inputs(spark, data_dir).buckets)


def corridor_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute speed and slowest point of each target's corridor."""
    data = Inputs(spark, data_dir)
    return traffic.aggregate_corridors(data.buckets, data.relations)


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time in minutes and travel time reliability per target corridor and hour."""
    data = Inputs(spark, data_dir)
    return sites.compute_travel_times(
        data.buckets, data.relations, data.table("monitor_sites")
    )


def unusual_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each congested minute as an incident or recurring congestion, based on the same time on all other dates."""
    return seasons.classify_congestion(Inputs(spark, data_dir).history.buckets())


def network_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per minute how much of the network is congested and how many congestion episodes start and end."""
    return traffic.summarize_network_state(Inputs(spark, data_dir).buckets)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitor's contiguous periods of congestion."""
    return traffic.find_congestion_episodes(Inputs(spark, data_dir).buckets)


def worst_monitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested monitors for each hour."""
    return traffic.rank_hourly_congestion(Inputs(spark, data_dir).buckets)


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute-to-minute speed class transition probabilities per monitor."""
    return traffic.compute_class_transitions(Inputs(spark, data_dir).buckets)


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps long enough to leave all of a monitor's lag features missing, with the number of dependent targets."""
    data = Inputs(spark, data_dir)
    return traffic.detect_outages(
        data.buckets, data.relations, data.minutes.latest_minute()
    )


def frozen_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitors stuck at a constant speed, which feed incorrect features to the models."""
    return traffic.find_constant_speed_runs(Inputs(spark, data_dir).buckets)
