"""Traffic reports over minute buckets with mean speeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from roadcast.functions import clock, speeds
from roadcast.operators import relations as lists
from roadcast.operators import series
from roadcast.operators.buckets import TOTAL_COLUMNS, sums
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import repartition_by_input_size

ROLLUP_GRAINS = {
    "quarter_hour": clock.QUARTER_HOUR,
    "hour": clock.HOUR,
    "day": clock.DAY,
}


def _is_congested(recipe: Recipe, speed_col: str = "mean_speed") -> Column:
    return speeds.is_congested(col(speed_col), recipe)


def _weighted_mean_speed() -> Column:
    return speeds.mean_speed(F.sum("speed_sum"), F.sum("vehicle_count")).alias(
        "mean_speed"
    )


def compute_rollups(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Aggregate totals per monitor by quarter hour, hour and day. Coarser grains roll up from the quarter hours."""
    quarter_hours = buckets.groupBy(
        "monitor_id",
        clock.period_start("minute_ts", clock.QUARTER_HOUR).alias("quarter"),
    ).agg(
        count("*").alias("n_minutes"),
        count_if(_is_congested(recipe)).alias("congested_minutes"),
        *sums(*TOTAL_COLUMNS),
    )
    periods = quarter_hours.select(
        "*", clock.enclosing_periods("quarter", ROLLUP_GRAINS)
    )
    return periods.groupBy("monitor_id", "grain", "period_start").agg(
        *sums("n_minutes", "congested_minutes", *TOTAL_COLUMNS), _weighted_mean_speed()
    )


def aggregate_corridors(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Aggregate traffic per minute across each target's listed monitors, and identify the slowest monitor."""
    slowest = F.min(struct("mean_speed", "monitor_id"))
    corridor_buckets = buckets.join(
        lists.get_target_monitor_pairs(relations), "monitor_id"
    )
    by_target_minute = repartition_by_input_size(
        corridor_buckets, "target_id", "minute_ts"
    ).groupBy("target_id", "minute_ts")
    return by_target_minute.agg(
        count("*").alias("n_reporting"),
        count_if(_is_congested(recipe)).alias("n_congested"),
        *sums("vehicle_count"),
        _weighted_mean_speed(),
        slowest["monitor_id"].alias("slowest_monitor"),
        slowest["mean_speed"].alias("slowest_speed"),
    )


def summarize_network_state(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Count congested monitors, congestion onsets and clearances per minute."""
    is_congested = _is_congested(recipe)
    was_congested = _is_congested(recipe, "speed_before")
    by_minute = series.add_offset_speeds(buckets, speed_before=-1).groupBy("minute_ts")
    return by_minute.agg(
        count("*").alias("n_monitors"),
        count_if(is_congested).alias("n_congested"),
        (count_if(is_congested) / count("*")).alias("congested_share"),
        count_if(is_congested & ~was_congested).alias("n_onsets"),
        count_if(was_congested & ~is_congested).alias("n_cleared"),
        *sums("vehicle_count"),
        _weighted_mean_speed(),
    )


def detect_state_changes(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Return monitor-minutes whose congestion state differs from the previous minute, with an ``is_onset`` flag."""
    is_congested = _is_congested(recipe)
    was_congested = _is_congested(recipe, "speed_before")
    changes = series.add_offset_speeds(buckets, speed_before=-1).filter(
        is_congested != was_congested
    )
    return changes.select("monitor_id", "minute_ts", is_congested.alias("is_onset"))


def find_congestion_episodes(
    buckets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Find runs of consecutive congested minutes per monitor. ``cleared`` is true if the next minute was observed."""
    aggregations = [*sums(*TOTAL_COLUMNS), F.min("lowest_speed").alias("lowest_speed")]
    minutes = buckets.withColumn("lowest_speed", col("mean_speed"))
    return series.find_state_runs(
        minutes, _is_congested(recipe), aggregations, keep=col("state")
    ).select(
        "monitor_id",
        "first_minute",
        "last_minute",
        col("n_buckets").alias("n_minutes"),
        "vehicle_count",
        speeds.mean_speed().alias("mean_speed"),
        "lowest_speed",
        clock.minutes_between("last_minute", "next_minute")
        .eqNullSafe(1)
        .alias("cleared"),
    )


def rank_hourly_congestion(
    buckets: DataFrame, top_n: int = 10, recipe: Recipe = STANDARD
) -> DataFrame:
    """Return the ``top_n`` most congested monitors per hour. Spark applies the limit per task before the shuffle."""
    hour_start = clock.period_start("minute_ts", clock.HOUR).alias("hour_start")
    congested = buckets.filter(_is_congested(recipe)).groupBy(hour_start, "monitor_id")
    hourly_totals = congested.agg(
        count("*").alias("congested_minutes"),
        F.sum("vehicle_count").alias("delayed_vehicles"),
    )
    sort_order = [desc("congested_minutes"), desc("delayed_vehicles"), "monitor_id"]
    rank = (
        row_number()
        .over(Window.partitionBy("hour_start").orderBy(*sort_order))
        .alias("place")
    )
    ranked = hourly_totals.select(
        "hour_start", rank, "monitor_id", "congested_minutes", "delayed_vehicles"
    )
    return ranked.filter(col("place") <= top_n)


def compute_class_transitions(
    buckets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Compute minute-to-minute transition counts and probabilities between speed classes for each monitor."""
    transitions = series.add_offset_speeds(buckets, speed_after=1).filter(
        col("speed_after").isNotNull()
    )
    counts = transitions.groupBy(
        "monitor_id",
        speeds.speed_class(col("mean_speed"), recipe).alias("from_class"),
        speeds.speed_class(col("speed_after"), recipe).alias("to_class"),
    ).agg(count("*").alias("n"))
    from_class_total = F.sum("n").over(Window.partitionBy("monitor_id", "from_class"))
    return counts.withColumn("probability", col("n") / from_class_total)


def detect_outages(
    buckets: DataFrame,
    relations: DataFrame,
    as_of: datetime | None,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Find gaps up to ``as_of`` that leave all of a monitor's lag features missing, and count its dependent targets."""
    gaps = series.find_state_runs(
        buckets.select("monitor_id", "minute_ts"), lit(True)
    ).select(
        "monitor_id",
        clock.shift_minutes("last_minute", 1).alias("first_minute"),
        coalesce(
            clock.shift_minutes("next_minute", -1), clock.timestamp_literal(as_of)
        ).alias("last_minute"),
        col("next_minute").isNull().alias("ongoing"),
    )
    n_minutes = clock.minutes_between("first_minute", "last_minute") + 1
    target_counts = (
        lists.get_target_monitor_pairs(relations).groupBy("monitor_id").count()
    )
    long_gaps = gaps.filter(n_minutes >= recipe.lags).join(
        target_counts, "monitor_id", "left"
    )
    return long_gaps.select(
        "monitor_id",
        "first_minute",
        "last_minute",
        n_minutes.alias("n_minutes"),
        "ongoing",
        zeroifnull("count").alias("n_targets"),
    )


def find_constant_speed_runs(buckets: DataFrame, min_buckets: int = 10) -> DataFrame:
    """Find runs of at least ``min_buckets`` buckets with identical mean speed. Missing minutes do not end a run."""
    is_long = col("n_buckets") >= min_buckets
    return series.find_state_runs(
        buckets,
        col("mean_speed"),
        sums("vehicle_count"),
        across_gaps=True,
        keep=is_long,
    ).select(
        "monitor_id",
        "first_minute",
        "last_minute",
        "n_buckets",
        "vehicle_count",
        col("state").alias("mean_speed"),
    )
