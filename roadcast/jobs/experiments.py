"""Training experiments to compare against the standard recipe: longer history, different classes and model families."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    collect_set,
    desc,
    get,
    lit,
    row_number,
    when,
    zip_with,
)

from roadcast.functions import clock, scoring
from roadcast.jobs.train import label_span, load_samples
from roadcast.operators import features, fitting
from roadcast.operators.models import split_intercepts
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed
from roadcast.sources.stores import MinuteSource
from roadcast.sources.tables import SnapshotTable

FAST_ROADS_RECIPE = Recipe(n_classes=11, intercept=True)


def fit_on_all_history(
    buckets: DataFrame,
    relations: DataFrame,
    model_table: SnapshotTable,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Fit and save one model per target on all its samples. ``train_accuracy`` is computed from the saved weights."""
    grids = checkpointed(features.sample_grids(buckets, relations, recipe))
    samples = features.build_labelled_vectors(grids, recipe, features=recipe.train_fill)
    models = model_table.replace(
        fitting.fit_classifiers(samples, ["target_id"], recipe)
    )

    eval_samples = features.build_labelled_vectors(
        grids.join(models, "target_id"), recipe, features=recipe.train_fill
    )
    is_correct = (scoring.predicted_class(recipe=recipe) == col("label")).cast("double")
    metrics = eval_samples.groupBy("target_id").agg(
        array_size(collect_set("label")).alias("n_classes"),
        avg(is_correct).alias("train_accuracy"),
    )
    return models.join(metrics, "target_id").select(
        "target_id",
        col("n_train").alias("n_samples"),
        "n_classes",
        "weights",
        "log_loss",
        "train_accuracy",
    )


def fit_for_fast_roads(buckets: DataFrame, relations: DataFrame) -> DataFrame:
    """Fit and evaluate on each target's full history with ``FAST_ROADS_RECIPE``, returning intercepts separately."""
    results = fitting.fit_and_test(
        features.samples(buckets, relations, FAST_ROADS_RECIPE), FAST_ROADS_RECIPE
    )
    count_cols = "n_samples", col("n_classes").alias("n_levels"), "n_test"
    return split_intercepts(results, FAST_ROADS_RECIPE).select(
        "target_id", *count_cols, "weights", "intercepts", "accuracy"
    )


def fit_shared_model(
    buckets: DataFrame,
    relations: DataFrame,
    model_table: SnapshotTable,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Fit and save one pooled classifier for all targets centered in a five-monitor list, then score their samples."""
    recipe = replace(recipe, intercept=True)
    n_neighbors = scoring.TYPICAL_NEIGHBOR_COUNT
    is_centered = (array_size("neighbors") == n_neighbors) & (
        get("neighbors", n_neighbors // 2) == col("target_id")
    )
    samples = checkpointed(
        features.samples(buckets, relations.filter(is_centered), recipe).drop(
            "n_missing", "speed"
        )
    )

    speed_features = F.slice("features", 1, n_neighbors * recipe.lags).alias("features")
    weights = fitting.fit_pooled(
        samples.filter(col("side") == "train").select("label", speed_features),
        recipe.n_classes,
    )
    model = model_table.replace(
        buckets.sparkSession.range(1).select(
            lit(weights).cast("array<double>").alias("weights")
        )
    )

    with_model = samples.withColumn(
        "weights", lit(model.first().weights).cast("array<double>")
    )
    return (
        with_model.withColumn(
            "scores",
            when(col("weights").isNotNull(), scoring.class_scores(recipe=recipe)),
        )
        .select(
            "target_id",
            "minute_ts",
            "label",
            "side",
            scoring.softmax("scores").alias("probabilities"),
        )
        .withColumn("prediction", scoring.argmax_class(col("probabilities"), recipe))
    )


def backtest_hourly(
    buckets: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Run a walk-forward backtest: fit one model per target and clock hour, then forecast the following hour."""
    grids = checkpointed(features.sample_grids(buckets, relations, recipe))
    hour = clock.period_number("hour_start", clock.HOUR)
    join_keys = ["target_id", "trained_on"]
    eval_grids = grids.withColumn("trained_on", hour - 1)
    train_grids = grids.withColumn("trained_on", hour).join(
        eval_grids.select(*join_keys), join_keys, "left_semi"
    )
    train_samples = features.build_labelled_vectors(
        train_grids, recipe, features=recipe.train_fill
    )
    models = fitting.fit_classifiers(
        train_samples, join_keys, recipe, at_most=clock.MINUTES_PER_HOUR
    )

    eval_samples = features.build_labelled_vectors(
        eval_grids.join(models, join_keys), recipe, features=recipe.train_fill
    )
    return eval_samples.select(
        "target_id",
        "minute_ts",
        "n_train",
        "label",
        col("log_loss").alias("train_loss"),
        scoring.predicted_class(recipe=recipe).alias("prediction"),
    )


def tune_hyperparameters(
    minute_source: MinuteSource,
    relations: DataFrame,
    lookback_hours: Sequence[int] = (1, 3),
    validation_minutes: int = 30,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Grid-search lookback, lag count and intercept per target, and flag the best combination as ``chosen``.

    Candidates are validated on the latest minutes and trained on the preceding ones. All fits run in a single stage.
    """
    recipe = replace(recipe, intercept=False)
    as_of = minute_source.latest_minute()
    max_lookback_minutes = max(lookback_hours) * clock.MINUTES_PER_HOUR
    samples = load_samples(
        Span.ending(as_of, validation_minutes + max_lookback_minutes - 1),
        minute_source,
        relations,
        recipe,
    )
    age = (
        clock.minutes_between("minute_ts", clock.timestamp_literal(as_of))
        - validation_minutes
    )
    param_grid = list(
        product(sorted(set(lookback_hours)), range(1, recipe.lags + 1), (False, True))
    )
    results = fitting.evaluate_hyperparams(
        samples.withColumn("age", age),
        param_grid,
        recipe,
        validation_minutes + max_lookback_minutes,
    )
    rank = row_number().over(
        Window.partitionBy("target_id").orderBy(
            desc("accuracy"), *fitting.HYPERPARAM_COLUMNS
        )
    )
    return results.withColumn("chosen", (rank == 1) & col("accuracy").isNotNull())


def regress_speeds(
    minute_source: MinuteSource,
    relations: DataFrame,
    l2_penalty: float = 100.0,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Fit a ridge regression of speed (km/h) on each target's earlier history, and predict the held-out last hour."""
    recipe = replace(recipe, intercept=False)
    in_last_hour = label_span(minute_source.latest_minute(), recipe).holds("minute_ts")
    grids = checkpointed(
        features.sample_grids(minute_source.buckets(), relations, recipe)
    )
    train_samples = features.build_labelled_vectors(
        grids, recipe, features=recipe.serve_fill
    ).filter(~in_last_hour)
    with_models = grids.join(
        fitting.fit_ridge_regressions(train_samples, l2_penalty), "target_id"
    )

    terms = zip_with("features", "weights", lambda speed, weight: speed * weight)
    predicted_speed = aggregate(
        terms, col("intercept"), lambda acc, term: acc + term
    ).alias("predicted_speed")
    eval_samples = features.build_labelled_vectors(
        with_models, recipe, features=recipe.serve_fill
    ).filter(in_last_hour)
    return eval_samples.select(
        "target_id",
        "minute_ts",
        "n_train",
        col("speed").alias("actual_speed"),
        predicted_speed,
    )
