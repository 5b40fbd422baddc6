"""Coverage and drift reports for trained models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from roadcast.functions import clock, scoring
from roadcast.operators import models
from roadcast.operators.buckets import classify
from roadcast.recipe import STANDARD, Recipe


def coverage(
    relations: DataFrame,
    trained_models: DataFrame,
    requests: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Report run counts, current model, request count and serving status for each configured or trained target."""
    is_accepted = scoring.passes_gate(col("accuracy"), recipe.min_accuracy)
    run_counts = trained_models.groupBy("target_id").agg(
        count("*").alias("n_runs"), count_if(is_accepted).alias("n_accepted")
    )
    request_counts = requests.groupBy("target_id").agg(
        count_distinct("request_id").alias("n_requests")
    )
    status = (
        when(col("configured").isNull(), "retired")
        .when(zeroifnull(array_size("neighbors")) == 0, "no_neighbors")
        .when(col("n_runs") == 0, "never_trained")
        .when(col("n_accepted") == 0, "none_accepted")
        .when(~scoring.is_usable(col("weights"), col("neighbors"), recipe), "unusable")
        .otherwise("ok")
    )
    return (
        relations.withColumn("configured", lit(True))
        .join(run_counts, "target_id", "full")
        .join(
            models.current(trained_models, recipe).select(*models.KEY, "weights"),
            "target_id",
            "left",
        )
        .join(request_counts, "target_id", "left")
        .fillna(0, ["n_runs", "n_accepted", "n_requests"])
        .select(
            "target_id",
            "n_runs",
            "n_accepted",
            "model_id",
            "n_requests",
            status.alias("status"),
        )
    )


def sweep_accuracy_thresholds(
    trained_models: DataFrame,
    relations: DataFrame,
    threshold_pcts: range = range(50, 100, 5),
) -> DataFrame:
    """For each accuracy threshold, report how many configured targets would be served and their mean model accuracy."""
    thresholds = explode(lit(list(threshold_pcts))).alias("threshold_pct")
    candidates = trained_models.join(relations, "target_id", "left_semi").select(
        "*", thresholds
    )
    accepted = candidates.filter(
        scoring.passes_gate(col("accuracy"), col("threshold_pct") / 100)
    )
    per_target = accepted.groupBy("threshold_pct", "target_id").agg(
        count("*").alias("n_passed"),
        models.latest_model_value("accuracy").alias("accuracy"),
    )
    per_threshold = per_target.groupBy("threshold_pct").agg(
        F.sum("n_passed").alias("n_passed"),
        count("*").alias("n_covered"),
        avg("accuracy").alias("mean_accuracy"),
    )
    all_thresholds = relations.agg(count("*").alias("n_targets")).select(
        thresholds, "n_targets"
    )
    report = all_thresholds.join(per_threshold, "threshold_pct", "left").fillna(
        0, ["n_passed", "n_covered"]
    )
    n_uncovered = (col("n_targets") - col("n_covered")).alias("n_uncovered")
    return report.select(
        "threshold_pct", "n_passed", "n_covered", n_uncovered, "mean_accuracy"
    )


def drift_hours(
    current_models: DataFrame, as_of: datetime | None, recipe: Recipe = STANDARD
) -> DataFrame:
    """Return the ``monitor_id`` and ``hour_start`` pairs whose buckets are needed to compute ``drift``."""

    def get_window_hours(end: Column) -> Column:
        start = clock.shift_minutes(end, 1 - recipe.label_minutes)
        return sequence(
            clock.period_number(start, clock.HOUR), clock.period_number(end, clock.HOUR)
        )

    hours = explode(
        concat(
            get_window_hours(col("trained_at")),
            get_window_hours(clock.timestamp_literal(as_of)),
        )
    )
    monitor_hours = current_models.select(
        col("target_id").alias("monitor_id"), hours.alias("hour")
    )
    return monitor_hours.withColumn(
        "hour_start", timestamp_seconds(col("hour") * clock.HOUR)
    )


def drift(
    buckets: DataFrame,
    current_models: DataFrame,
    as_of: datetime | None,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Measure the drift in each target's speed class distribution.

    Drift is the total variation distance between the windows ending at ``trained_at`` and at ``as_of``.
    """

    def is_in_window(end: Column | str) -> Column:
        return clock.minutes_between("minute_ts", end).between(
            0, recipe.label_minutes - 1
        )

    def get_class_proportion(period: str, k: int) -> Column:
        return try_divide(
            count_if(col(period) & (col("speed_class") == k)), count_if(period)
        )

    training_times = current_models.select(*models.KEY, "trained_at")
    classified = (
        classify(buckets, recipe)
        .withColumnRenamed("monitor_id", "target_id")
        .join(training_times, "target_id")
    )
    with_window_flags = classified.withColumns(
        {
            "then": is_in_window("trained_at"),
            "now": is_in_window(clock.timestamp_literal(as_of)),
        }
    )
    distance = (
        sum(
            F.abs(get_class_proportion("then", k) - get_class_proportion("now", k))
            for k in range(recipe.n_classes)
        )
        / 2
    )
    metrics = with_window_flags.groupBy("target_id").agg(
        count_if("then").alias("n_then"),
        count_if("now").alias("n_now"),
        distance.alias("drift"),
    )
    report = training_times.join(metrics, "target_id", "left").fillna(
        0, ["n_then", "n_now"]
    )
    # Rounding errors can push the distance between disjoint distributions slightly above 1.
    clamped_drift = when(col("drift") > 1, 1.0).otherwise(col("drift"))
    return report.select(*models.KEY, "n_then", "n_now", clamped_drift.alias("drift"))
