"""Build feature vectors from the lagged speeds of the monitors in each target's neighbor list.

Joining every minute to each of its feature slots would shuffle each speed about fifteen times. Instead, each hour is
shuffled as a single row:

1. ``build_hourly_series`` packs one hour of a monitor's speeds, plus a short lookback, into one array.
2. These arrays are joined to the neighbor lists and interleaved into one *grid* per target and hour, ordered by minute
   and then by list position, with null for missing values.
3. ``build_vectors`` extracts each feature vector as a single slice of the grid, without another shuffle.

Group size is bounded by one hour of one target, regardless of history length or key skew. Prefer joining models to the
grids, so their weights are shuffled once per hour instead of once per minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    getbit,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    transform,
)

from roadcast.functions import clock, scoring, speeds
from roadcast.functions.clock import MINUTES_PER_HOUR
from roadcast.operators import relations as lists
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import repartition_for_parallelism

TARGET_HOUR_KEY = ["target_id", "hour_start"]


def build_hourly_series(buckets: DataFrame, lead_in: int) -> DataFrame:
    """Collect mean ``speeds`` per ``monitor_id`` and ``hour_start``: ``lead_in`` lookback minutes, then the hour."""
    minute = col("minute")
    hours = sequence(
        floor(minute / MINUTES_PER_HOUR), floor((minute + lead_in) / MINUTES_PER_HOUR)
    )
    indexed_speeds = (
        buckets.select(
            "monitor_id",
            "mean_speed",
            clock.period_number("minute_ts", clock.MINUTE).alias("minute"),
        )
        .withColumn("hour", explode(hours))
        .select(
            "monitor_id",
            "hour",
            (minute + lead_in - col("hour") * MINUTES_PER_HOUR).alias("i"),
            "mean_speed",
        )
    )
    # An hour's minutes are spread across input partitions, so partial aggregation would only shuffle mostly null arrays.
    return (
        indexed_speeds.repartition("monitor_id", "hour")
        .groupBy("monitor_id", "hour")
        .agg(_collect_speeds(lead_in + MINUTES_PER_HOUR))
        .select(
            "monitor_id",
            timestamp_seconds(col("hour") * clock.HOUR).alias("hour_start"),
            "speeds",
        )
    )


def build_minute_masks(df: DataFrame, key_column: str, time_column: str) -> DataFrame:
    """Build a ``mask`` per ``key_column`` and ``hour_start``, with one bit set for each minute that has a row."""
    bits = df.select(
        key_column,
        clock.period_start(time_column, clock.HOUR).alias("hour_start"),
        minute_bit(time_column).alias("mask"),
    )
    return bits.groupBy(key_column, "hour_start").agg(bit_or("mask").alias("mask"))


def minute_bit(time_column: str) -> Column:
    """Return the bit that represents a timestamp's minute in the hourly bitmask."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), clock.minute_of_hour(time_column)
    )


def sample_grids(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Build grids for trainable targets. ``minutes`` lists the minutes in which the target itself has a bucket."""
    target_pos = (array_position("neighbors", col("target_id")) - 1).cast("int")
    neighbors = lists.explode_neighbors(
        lists.trainable(relations).select(
            "target_id", "neighbors", target_pos.alias("own_pos")
        )
    )
    neighbor_series = neighbors.join(
        build_hourly_series(buckets, recipe.lags), "monitor_id"
    )
    grids = _interleave_series(
        neighbor_series, recipe.lags + MINUTES_PER_HOUR, *TARGET_HOUR_KEY, "own_pos"
    )
    return grids.withColumn(
        "minutes",
        F.filter(
            _all_minutes_of_hour(),
            lambda minute: _target_speed(minute, recipe).isNotNull(),
        ),
    )


def build_request_grids(
    masks: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Build grids for the ``minutes`` set in per-target masks from ``build_minute_masks``, even if data is missing."""
    neighbors = lists.explode_neighbors(
        masks.join(relations.select("target_id", "neighbors"), "target_id")
    )
    neighbor_series = neighbors.join(
        build_hourly_series(buckets, recipe.lags), ["monitor_id", "hour_start"], "left"
    )
    grids = _interleave_series(
        neighbor_series, recipe.lags + MINUTES_PER_HOUR, *TARGET_HOUR_KEY, "mask"
    )
    return grids.withColumn(
        "minutes",
        F.filter(_all_minutes_of_hour(), lambda minute: getbit("mask", minute) == 1),
    )


def build_minute_grids(
    minute: Column, buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Build every target's grid for one minute. ``hour_start`` is that minute, and grids hold only the lookback."""
    minute_index = (
        clock.period_number("minute_ts", clock.MINUTE)
        - clock.period_number(minute, clock.MINUTE)
        + recipe.lags
    )
    series = (
        buckets.withColumn("i", minute_index)
        .groupBy("monitor_id")
        .agg(_collect_speeds(recipe.lags))
    )
    neighbor_series = lists.explode_neighbors(
        relations.select("target_id", "neighbors")
    ).join(series, "monitor_id", "left")
    time_columns = {
        "hour_start": clock.period_start(minute, clock.MINUTE),
        "minutes": lit([0]),
    }
    return _interleave_series(neighbor_series, recipe.lags, "target_id").withColumns(
        time_columns
    )


def build_vectors(grids: DataFrame, recipe: Recipe, **fill_values: float) -> DataFrame:
    """Explode each grid into one row per minute, with ``minute_ts`` and the missing feature count, ``n_missing``.

    Each keyword argument names a vector column to add and gives the speed used to impute its missing values.
    """

    def impute_grid(fill_value: float) -> Column:
        return transform("grid", lambda speed: coalesce(speed, lit(float(fill_value))))

    def slice_lags(grid_column: str) -> Column:
        return F.slice(
            grid_column,
            col("minute") * col("n_entries") + 1,
            recipe.lags * col("n_entries"),
        )

    def extract_vector(grid_column: str) -> Column:
        return (
            array_append(slice_lags(grid_column), 1.0)
            if recipe.intercept
            else slice_lags(grid_column)
        )

    # With a plain explode, Spark would push down an empty-array filter and compute every grid twice.
    return (
        grids.withColumns(
            {name: impute_grid(fill_value) for name, fill_value in fill_values.items()}
        )
        .withColumn("minute", explode_outer("minutes"))
        .filter(col("minute").isNotNull())
        .withColumns(
            {
                "minute_ts": clock.shift_minutes("hour_start", col("minute")),
                "n_missing": array_size(
                    F.filter(slice_lags("grid"), lambda speed: speed.isNull())
                ),
                **{name: extract_vector(name) for name in fill_values},
            }
        )
    )


def build_labelled_vectors(
    grids: DataFrame, recipe: Recipe, **fill_values: float
) -> DataFrame:
    """Apply ``build_vectors`` to sample grids and add the target's ``speed``, ``label`` and ``previous_speed``."""
    minute = col("minute")
    target_speeds = {
        "speed": _target_speed(minute, recipe),
        "previous_speed": _target_speed(minute - 1, recipe),
    }
    vectors = build_vectors(grids, recipe, **fill_values).withColumns(target_speeds)
    return vectors.withColumn("label", speeds.speed_class(col("speed"), recipe))


def samples(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Build one labelled sample per minute bucket of each trainable target. Samples with missing features are kept."""
    vectors = build_labelled_vectors(
        sample_grids(buckets, relations, recipe), recipe, features=recipe.train_fill
    )
    split = scoring.assign_train_test_split(recipe).alias("side")
    return vectors.select(
        "target_id", "minute_ts", "label", "features", "n_missing", "speed", split
    )


def build_labels(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Build ``samples`` without features, which requires only each target's own buckets."""
    target_speeds = buckets.selectExpr(
        "monitor_id AS target_id", "minute_ts", "mean_speed AS speed"
    )
    label_and_split = {
        "label": speeds.speed_class(col("speed"), recipe),
        "side": scoring.assign_train_test_split(recipe),
    }
    return target_speeds.join(
        lists.trainable(relations), "target_id", "left_semi"
    ).withColumns(label_and_split)


def _collect_speeds(n_minutes: int) -> Column:
    """Aggregate mean speeds into a ``speeds`` array indexed by minute ``i``, with null for missing minutes."""
    elements_sql = ", ".join(
        f"max(mean_speed) FILTER (WHERE i = {i})" for i in range(n_minutes)
    )
    return expr(f"array({elements_sql})").alias("speeds")


def _interleave_series(
    neighbor_series: DataFrame, n_minutes: int, *group_columns: str
) -> DataFrame:
    """Interleave the per-neighbor speed series into one ``grid`` per distinct value of ``group_columns``."""
    ordered_series_sql = "transform(sequence(0, n_entries - 1), pos -> by_pos[pos])"
    transposed_sql = (
        f"transform(sequence(0, {n_minutes - 1}), i -> transform(listed, s -> s[i]))"
    )
    # The single-element array binds the ordered series to a lambda variable, so they are looked up once, not per minute.
    grid = expr(
        f"transform(array({ordered_series_sql}), listed -> flatten({transposed_sql}))[0]"
    )
    speeds_by_pos = map_from_entries(collect_list(struct("pos", "speeds"))).alias(
        "by_pos"
    )
    group_key = [*group_columns, "n_entries"]
    grouped_series = (
        repartition_for_parallelism(neighbor_series, *group_key)
        .groupBy(*group_key)
        .agg(speeds_by_pos)
    )
    return grouped_series.withColumn("grid", grid).drop("by_pos")


def _target_speed(minute: Column, recipe: Recipe) -> Column:
    return get("grid", (minute + recipe.lags) * col("n_entries") + col("own_pos"))


def _all_minutes_of_hour() -> Column:
    return sequence(lit(0), lit(MINUTES_PER_HOUR - 1))
