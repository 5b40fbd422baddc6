"""Validate requests and generate forecasts. ``targets`` always refers to the output of ``models.served_targets``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
)

from roadcast.functions import clock, scoring, speeds
from roadcast.operators import features, models
from roadcast.operators import relations as lists
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed

KEY = ["target_id", "forecast_ts"]


def validate(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Add each request's ``forecast_ts`` and its ``status``: bad_time, unknown_target, no_neighbors or ok."""
    neighbor_counts = relations.select(
        "target_id", zeroifnull(array_size("neighbors")).alias("n_entries")
    )
    status = (
        when(col("forecast_ts").isNull(), "bad_time")
        .when(col("n_entries").isNull(), "unknown_target")
        .when(col("n_entries") == 0, "no_neighbors")
        .otherwise("ok")
    )
    parsed = requests.withColumn("forecast_ts", clock.parse_minute(col("request_time")))
    return parsed.join(neighbor_counts, "target_id", "left").select(
        *parsed.columns, status.alias("status")
    )


def asked_minutes(requests: DataFrame, relations: DataFrame) -> DataFrame:
    """Return ``target_id`` and ``forecast_ts`` for valid requests, deduplicating before the join to reduce skew."""
    validated = validate(
        requests.select("target_id", "request_time").distinct(), relations
    )
    return validated.filter(col("status") == "ok").select(*KEY)


def build_request_masks(requests: DataFrame) -> DataFrame:
    """Aggregate ``target_id`` and ``forecast_ts`` rows into one bitmask per target and hour, ignoring duplicates."""
    return features.build_minute_masks(requests, *KEY)


def required_monitor_hours(
    masks: DataFrame, relations: DataFrame, lags: int
) -> DataFrame:
    """Return the ``monitor_id`` and ``hour_start`` pairs needed for the requested minutes. May contain duplicates."""
    first_minute = bit_count((col("mask") - 1).bitwiseAND(bitwise_not("mask")))
    lookback_start = clock.shift_minutes("hour_start", first_minute - lags)
    hours = sequence(
        clock.period_number(lookback_start, clock.HOUR),
        clock.period_number("hour_start", clock.HOUR),
    )
    monitor_hours = masks.withColumn("hour", explode(hours)).join(
        lists.get_target_monitor_pairs(relations), "target_id"
    )
    return monitor_hours.select(
        "monitor_id", timestamp_seconds(col("hour") * clock.HOUR).alias("hour_start")
    )


def affected_masks(
    changed_buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Return a bitmask per target and hour of the minutes whose feature vectors depend on a changed bucket."""
    lagged = changed_buckets.withColumn(
        "ahead", explode(sequence(lit(1), lit(recipe.lags)))
    )
    shifted = lagged.withColumn("ts", clock.shift_minutes("minute_ts", col("ahead")))
    target_masks = features.build_minute_masks(shifted, "monitor_id", "ts").join(
        lists.get_target_monitor_pairs(relations), "monitor_id"
    )
    return target_masks.groupBy(*features.TARGET_HOUR_KEY).agg(
        bit_or("mask").alias("mask")
    )


def serving_vectors(
    masks: DataFrame,
    buckets: DataFrame,
    relations: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Build the ``features`` vector and ``n_missing`` count for each requested forecast."""
    grids = features.build_request_grids(masks, buckets, relations, recipe)
    vectors = features.build_vectors(
        grids, recipe, features=recipe.serve_fill
    ).withColumnRenamed("minute_ts", "forecast_ts")
    return vectors.select(*KEY, "features", "n_missing")


def predict(
    masks: DataFrame, buckets: DataFrame, targets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Generate one forecast per requested target and minute using the target's current model."""
    grids = features.build_request_grids(masks, buckets, targets, recipe)
    return predict_grids(grids.join(targets.drop("neighbors"), "target_id"), recipe)


def predict_minute(
    minute: Column, buckets: DataFrame, targets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Generate one forecast per target for the given minute."""
    grids = features.build_minute_grids(minute, buckets, targets, recipe)
    return predict_grids(grids.join(targets.drop("neighbors"), "target_id"), recipe)


def predict_grids(grids: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Generate forecasts from grids with ``model_id`` and ``weights``. Predictions are null where those are null."""
    vectors = features.build_vectors(
        grids, recipe, features=recipe.serve_fill
    ).withColumnRenamed("minute_ts", "forecast_ts")
    return _with_prediction_and_free_flow(vectors, recipe).select(
        *KEY, "n_missing", "model_id", "prediction", "free_flowing"
    )


def predict_recursively(
    buckets: DataFrame,
    targets: DataFrame,
    as_of: datetime | None,
    steps: int,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Forecast the ``steps`` minutes after ``as_of``, using each minute's predictions as features for the next.

    Monitors with a usable model take the midpoint of their predicted speed class. All others are forward-filled.
    """
    targets = checkpointed(models.filter_usable_targets(targets))
    neighbors = lists.explode_neighbors(targets.select("target_id", "neighbors"))
    requests = targets.withColumn(
        "forecast_ts", clock.shift_minutes(clock.timestamp_literal(as_of), 1)
    )
    state = serving_vectors(
        build_request_masks(requests), buckets, targets, recipe
    ).join(targets, "target_id")

    result = None
    for step in range(1, steps + 1):
        state = checkpointed(_with_prediction_and_free_flow(state, recipe))
        forecasts = state.select(
            "target_id",
            lit(step).alias("step"),
            "forecast_ts",
            "prediction",
            "free_flowing",
        )
        result = forecasts if result is None else result.union(forecasts)
        state = _advance_one_minute(state, neighbors, recipe)
    return result


def _advance_one_minute(
    state: DataFrame, neighbors: DataFrame, recipe: Recipe
) -> DataFrame:
    """Slide each feature window forward by dropping the oldest minute and appending the predicted one."""
    predicted_speeds = state.select(
        col("target_id").alias("monitor_id"),
        speeds.class_midpoint(col("prediction"), recipe).alias("speed"),
    )
    speed_by_pos = map_from_entries(collect_list(struct("pos", "speed"))).alias(
        "by_pos"
    )
    neighbor_speeds = (
        neighbors.join(predicted_speeds, "monitor_id")
        .groupBy("target_id")
        .agg(speed_by_pos)
    )

    n_neighbors = array_size("neighbors")
    retained_lags = F.slice(
        "features", n_neighbors + 1, (recipe.lags - 1) * n_neighbors
    )
    last_speeds = F.slice("features", (recipe.lags - 1) * n_neighbors + 1, n_neighbors)
    next_speeds = transform(
        last_speeds, lambda speed, pos: coalesce(col("by_pos")[pos], speed)
    )
    intercept = F.slice(
        "features", recipe.lags * n_neighbors + 1, int(recipe.intercept)
    )
    updates = {
        "features": concat(retained_lags, next_speeds, intercept),
        "forecast_ts": clock.shift_minutes("forecast_ts", 1),
    }
    return (
        state.join(neighbor_speeds, "target_id", "left")
        .withColumns(updates)
        .drop("by_pos")
    )


def _with_prediction_and_free_flow(df: DataFrame, recipe: Recipe) -> DataFrame:
    predictions = df.withColumn("prediction", scoring.predicted_class(recipe=recipe))
    return predictions.withColumn(
        "free_flowing", speeds.is_free_flowing(col("prediction"), recipe)
    )
