"""Graph analytics on the road network defined by the relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from roadcast.functions import clock
from roadcast.operators import features, graph, models
from roadcast.operators import relations as lists
from roadcast.runtime import checkpointed, staged, get_partition_count


def find_network_components(relations: DataFrame) -> DataFrame:
    """Return each monitor's connected component, identified by its smallest monitor ID, and the component's size."""
    edges = lists.get_target_monitor_pairs(relations).toDF("src", "dst")
    components = graph.connected_components(edges).withColumnRenamed(
        "node", "monitor_id"
    )
    members = lists.get_all_monitors(relations).join(components, "monitor_id", "left")

    # One component may contain most monitors, so salt both the aggregation and the join to avoid skew.
    salt = pmod(
        xxhash64("monitor_id"), lit(get_partition_count(relations.sparkSession))
    )
    members = checkpointed(
        members.withColumns(
            {"component": coalesce("component", "monitor_id"), "salt": salt}
        )
    )
    salted_keys = ["component", "salt"]
    component_window = Window.partitionBy("component")
    totals = members.groupBy(*salted_keys).agg(
        F.min(F.min("monitor_id")).over(component_window).alias("component_id"),
        F.sum(count("*")).over(component_window).alias("n_monitors"),
        F.sum(count_if("is_target")).over(component_window).alias("n_targets"),
    )
    return members.join(totals, salted_keys).select(
        "monitor_id", "component_id", "n_monitors", "n_targets"
    )


def cluster_congestion_episodes(episodes: DataFrame, relations: DataFrame) -> DataFrame:
    """Cluster congestion episodes that overlap in time on adjacent monitors into traffic jams.

    Using episodes rather than individual minutes as nodes collapses chains of consecutive minutes before the
    connected components search.
    """
    node_id = concat_ws(
        "@", "monitor_id", clock.period_number("first_minute", clock.MINUTE)
    )
    episodes = checkpointed(
        episodes.select(
            node_id.alias("node"),
            "monitor_id",
            "first_minute",
            "last_minute",
            "n_minutes",
            "vehicle_count",
        )
    )
    components = graph.connected_components(_build_overlap_edges(episodes, relations))
    members = episodes.join(components, "node", "left").withColumn(
        "jam", coalesce("component", "node")
    )
    time_bounds = [
        F.min("first_minute").alias("first_minute"),
        F.max("last_minute").alias("last_minute"),
    ]
    per_monitor = members.groupBy("jam", "monitor_id").agg(
        *time_bounds,
        F.sum("n_minutes").alias("n_buckets"),
        F.sum("vehicle_count").alias("vehicle_count"),
    )
    jams = per_monitor.groupBy("jam").agg(
        F.min(struct("first_minute", "monitor_id"))["monitor_id"].alias(
            "origin_monitor"
        ),
        *time_bounds,
        F.sum("n_buckets").alias("n_buckets"),
        count("*").alias("n_monitors"),
        F.sum("vehicle_count").alias("vehicle_count"),
    )
    return jams.drop("jam")


def compute_congestion_propagation(
    state_changes: DataFrame, relations: DataFrame, within_minutes: int = 5
) -> DataFrame:
    """For each directed edge, count how often a congestion onset is soon followed by one at the destination."""
    onsets = checkpointed(
        state_changes.filter("is_onset").select("monitor_id", "minute_ts")
    )
    onset_delays = onsets.withColumn(
        "delay", explode(sequence(lit(1), lit(within_minutes)))
    )
    source_ts = clock.shift_minutes("minute_ts", -col("delay")).alias("minute_ts")
    next_onsets = onset_delays.groupBy(
        col("monitor_id").alias("to_monitor"), source_ts
    ).agg(F.min("delay").alias("delay"))
    return (
        onsets.toDF("from_monitor", "minute_ts")
        .join(
            lists.build_edges(relations).toDF("from_monitor", "to_monitor"),
            "from_monitor",
        )
        .join(next_onsets, ["to_monitor", "minute_ts"], "left")
        .groupBy("from_monitor", "to_monitor")
        .agg(
            count("*").alias("n_onsets"),
            count("delay").alias("n_followed"),
            avg("delay").alias("mean_delay_minutes"),
        )
    )


def find_nearest_served_targets(relations: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each monitor's nearest target with usable weights (``served_by``) and its distance in ``hops``."""
    seeds = models.filter_usable_targets(targets).selectExpr("target_id AS node")
    nearest = graph.find_nearest_seeds(seeds, lists.build_edges(relations)).toDF(
        "monitor_id", "hops", "served_by"
    )
    return (
        lists.get_all_monitors(relations)
        .join(nearest, "monitor_id", "left")
        .select("monitor_id", "served_by", "hops")
    )


def impute_missing_speeds(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Impute each minute's missing speeds hop by hop, using the mean of adjacent monitors that already have a value.

    Most monitors report data, so gap boundaries are detected on hourly arrays and only those minutes are kept as rows.
    """
    edges = staged(lists.build_edges(relations))
    series = checkpointed(features.build_hourly_series(buckets, lead_in=0))
    boundary_edges = checkpointed(
        edges.join(series.toDF("src", "hour_start", "offered"), "src")
        .join(
            series.toDF("dst", "hour_start", "measured"), ["dst", "hour_start"], "left"
        )
        .select("*", posexplode("offered").alias("minute", "speed"))
        .filter(col("speed").isNotNull() & get("measured", col("minute")).isNull())
        .select(
            "src",
            "dst",
            clock.shift_minutes("hour_start", col("minute")).alias("minute_ts"),
            "speed",
        )
    )
    # Clamp to [min, max]: floating-point error could push the mean of equal speeds just outside that range.
    clamped_mean = least(greatest(avg("speed"), F.min("speed")), F.max("speed")).alias(
        "speed"
    )
    seeds = boundary_edges.groupBy(col("dst").alias("node"), "minute_ts").agg(
        clamped_mean
    )
    imputed = graph.propagate_from_seeds(
        seeds,
        edges,
        clamped_mean,
        per=["minute_ts"],
        closed=boundary_edges.withColumnRenamed("src", "node"),
    )
    return imputed.selectExpr(
        "node AS monitor_id",
        "minute_ts",
        "hops + 1 AS fill_round",
        "speed AS estimated_speed",
    )


def _build_overlap_edges(episodes: DataFrame, relations: DataFrame) -> DataFrame:
    """Build edges between episodes on adjacent monitors that overlap by at least one minute.

    The range join is binned by hour, which limits each side to 30 episodes per join key.
    """
    hours = sequence(
        clock.period_number("first_minute", clock.HOUR),
        clock.period_number("last_minute", clock.HOUR),
    )
    episodes_by_hour = episodes.select(
        "monitor_id", explode(hours), struct("node", "first_minute", "last_minute")
    )
    edges = lists.build_edges(relations).filter(col("src") < col("dst"))
    overlap_start = greatest("one.first_minute", "other.first_minute")
    overlap_end = least("one.last_minute", "other.last_minute")
    return (
        edges.join(episodes_by_hour.toDF("src", "hour", "one"), "src")
        .join(episodes_by_hour.toDF("dst", "hour", "other"), ["dst", "hour"])
        .filter(
            (overlap_start <= overlap_end)
            & (clock.period_number(overlap_start, clock.HOUR) == col("hour"))
        )
        .selectExpr("one.node AS src", "other.node AS dst")
    )
