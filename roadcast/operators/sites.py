"""Derive neighbor lists and road segment travel times from monitor locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    lag,
    lead,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from roadcast.functions import clock
from roadcast.operators import relations as lists
from roadcast.operators.ranking import add_group_rank
from roadcast.runtime import repartition_by_input_size

ROAD_DIRECTION_KEYS = ["road_id", "direction"]


def filter_valid_sites(sites: DataFrame) -> DataFrame:
    """Keep sites with a non-null road ID, a finite position and a valid direction."""
    is_finite = F.abs("position_km") < float("inf")
    valid_sites = sites.filter(
        col("road_id").isNotNull() & col("direction").isin("up", "down") & is_finite
    )
    return valid_sites.select("monitor_id", *ROAD_DIRECTION_KEYS, "position_km")


def derive_relations(sites: DataFrame, max_hops: int = 2) -> DataFrame:
    """Build a neighbor list for each monitor with a valid site.

    Each list contains the monitor itself and up to ``max_hops`` monitors before and after it, in driving order.
    """
    signed_position = when(col("direction") == "up", col("position_km")).otherwise(
        -col("position_km")
    )
    positions = filter_valid_sites(sites).select(
        "monitor_id",
        concat_ws(" ", *ROAD_DIRECTION_KEYS).alias("side"),
        signed_position.alias("driven"),
    )
    ranked = add_group_rank(positions, "side", ["driven", "monitor_id"])
    exploded = ranked.withColumn(
        "centre", explode(sequence(col("place") - max_hops, col("place") + max_hops))
    )
    neighbor_lists = exploded.groupBy("side", "centre").agg(
        F.max(when(col("place") == col("centre"), col("monitor_id"))).alias(
            "target_id"
        ),
        sort_array(collect_list(struct("place", "monitor_id")))["monitor_id"].alias(
            "neighbors"
        ),
    )
    return neighbor_lists.filter(col("target_id").isNotNull()).select(
        "target_id", "neighbors"
    )


def compare_relations(derived: DataFrame, configured: DataFrame) -> DataFrame:
    """Compare derived and configured neighbors, ignoring order, and add a ``status`` of new, same or different."""
    normalized_neighbors = coalesce(
        sort_array(array_distinct(array_compact("neighbors"))), array()
    )
    joined = derived.join(
        configured.select("target_id", normalized_neighbors.alias("configured")),
        "target_id",
        "left",
    )
    is_same = col("configured") == sort_array("neighbors")
    status = (
        when(col("configured").isNull(), "new")
        .when(is_same, "same")
        .otherwise("different")
    )
    return joined.select("target_id", "neighbors", status.alias("status"))


def stretches(relations: DataFrame, sites: DataFrame) -> DataFrame:
    """Build each target's road segment from its listed monitors with the same road and direction.

    ``share_km`` is the length of the part of the segment that is nearest to each monitor.
    """
    sites = filter_valid_sites(sites)
    position = col("position_km")
    targets = sites.select(col("monitor_id").alias("target_id"), *ROAD_DIRECTION_KEYS)
    members = (
        lists.get_target_monitor_pairs(relations)
        .join(targets, "target_id")
        .join(sites, ["monitor_id", *ROAD_DIRECTION_KEYS])
    )

    segment_window = Window.partitionBy("target_id")
    position_window = segment_window.orderBy(position, "monitor_id")
    prev_km, next_km = (
        coalesce(shift(position).over(position_window), position)
        for shift in (lag, lead)
    )
    return members.select(
        "target_id",
        "monitor_id",
        ((next_km - prev_km) / 2).alias("share_km"),
        (
            F.max(position).over(segment_window) - F.min(position).over(segment_window)
        ).alias("length_km"),
        count("*").over(segment_window).alias("n_monitors"),
    ).filter(col("length_km") > 0)


def compute_travel_times(
    buckets: DataFrame, relations: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute hourly travel time statistics for each target's road segment.

    Only minutes in which every monitor on the segment reports a positive speed are included.
    """
    # Use a shuffle hash join with the segments as the build side, so the much larger buckets table needs no sort.
    moving_buckets = buckets.filter(col("mean_speed") > 0).join(
        stretches(relations, sites).hint("shuffle_hash"), "monitor_id"
    )
    target_hour_keys = ["target_id", "hour_start"]
    monitor_times = moving_buckets.select(
        "target_id",
        clock.period_start("minute_ts", clock.HOUR).alias("hour_start"),
        "length_km",
        "n_monitors",
        clock.minute_of_hour("minute_ts").alias("minute"),
        (col("share_km") / col("mean_speed") * clock.MINUTES_PER_HOUR).alias("minutes"),
    )
    segment_times = (
        repartition_by_input_size(monitor_times, *target_hour_keys)
        .groupBy(*target_hour_keys, "length_km", "n_monitors", "minute")
        .agg(count("*").alias("n_moving"), F.sum("minutes").alias("minutes"))
    )
    hourly_stats = (
        segment_times.filter(col("n_moving") == col("n_monitors"))
        .groupBy(*target_hour_keys, "length_km")
        .agg(
            count("*").alias("n_timed"),
            avg("minutes").alias("mean_minutes"),
            sort_array(collect_list("minutes")).alias("times"),
        )
    )

    def get_percentile(percent: int) -> Column:
        return element_at("times", ceil(col("n_timed") * percent / 100).cast("int"))

    percentile_cols = {
        "median_minutes": get_percentile(50),
        "p95_minutes": get_percentile(95),
    }
    percentile_cols["reliability_ratio"] = try_divide(
        get_percentile(95), get_percentile(50)
    )
    return hourly_stats.withColumns(percentile_cols).drop("times")
