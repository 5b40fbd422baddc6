"""Evaluation metrics for models and forecasts.

``grids`` come from ``features.sample_grids``, ``targets`` from ``models.served_targets`` and ``scored`` from ``score``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    isnan,
    least,
    lit,
    min_by,
    nanvl,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from roadcast.functions import scoring, speeds
from roadcast.operators import features, models, ranking, traffic
from roadcast.operators import relations as lists
from roadcast.operators.buckets import classify
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed, repartition_for_parallelism


def _count_correct(prediction: Column | str = "prediction") -> Column:
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    return count_if(prediction == col("label"))


def _predict_samples(
    grids_with_weights: DataFrame, recipe: Recipe, **fill_values: float
) -> DataFrame:
    samples = features.build_labelled_vectors(grids_with_weights, recipe, **fill_values)
    return samples.withColumn("prediction", scoring.predicted_class(recipe=recipe))


def _with_current_weights(grids: DataFrame, targets: DataFrame) -> DataFrame:
    return grids.join(
        models.filter_usable_targets(targets).drop("neighbors"), "target_id"
    )


def score(grids: DataFrame, targets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Score the samples of targets that have a usable current model, adding ``model_id`` and ``prediction``."""
    return _predict_samples(
        _with_current_weights(grids, targets), recipe, features=recipe.train_fill
    )


def replay_predictions(
    grids: DataFrame,
    trained: DataFrame,
    relations: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Reproduce each sample's serving-time ``prediction``, using the model that was active at that minute."""
    return _predict_samples(
        models.join_models_as_of(grids, trained, relations, recipe),
        recipe,
        features=recipe.serve_fill,
    )


def slot_statistics(
    grids: DataFrame, relations: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Compute each feature slot's missing count, mean and standard deviation, imputing as in training."""
    vectors = features.build_vectors(grids, recipe, features=float("nan"))
    imputed = nanvl("value", lit(recipe.train_fill))
    # Merging partial variances introduces floating-point error, even when all values are equal.
    has_variance = (F.min(imputed) < F.max(imputed)).cast("int")
    statistics = (
        vectors.select("target_id", posexplode("features").alias("slot", "value"))
        .groupBy("target_id", "slot")
        .agg(
            count("*").alias("n_samples"),
            count_if(isnan("value")).alias("n_missing"),
            avg(imputed).alias("mean_value"),
            (stddev_samp(imputed) * has_variance).alias("stddev_value"),
        )
    )
    return lists.build_feature_slots(relations, recipe).join(
        statistics, ["target_id", "slot"]
    )


def accuracy_since_training(
    grids: DataFrame,
    relations: DataFrame,
    current_models: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Compute the accuracy of each target's current model on samples later than its training time."""
    model_metadata = current_models.select("target_id", "model_id", "trained_at")
    usable_models = models.usable(current_models, relations, recipe).select(
        "target_id", "trained_at", "weights"
    )
    scored = _predict_samples(
        grids.join(usable_models, "target_id"), recipe, features=recipe.train_fill
    )
    post_training = scored.filter(col("minute_ts") > col("trained_at"))
    counts = post_training.groupBy("target_id").agg(
        count("*").alias("n_scored"), _count_correct().alias("n_correct")
    )
    report = relations.join(model_metadata, "target_id", "left").join(
        counts, "target_id", "left"
    )
    accuracy = try_divide("n_correct", "n_scored")
    return report.fillna(0, ["n_scored", "n_correct"]).select(
        *models.KEY,
        "n_scored",
        "n_correct",
        accuracy.alias("accuracy"),
        scoring.passes_gate(accuracy, recipe.min_accuracy).alias("still_passes"),
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Build a confusion matrix per target, with raw counts and shares normalized by label and by prediction."""
    counts = scored.groupBy("target_id", "label", "prediction").agg(
        count("*").alias("n")
    )
    # Each target has at most n_classes^2 rows, so a single shuffle by target covers both windows.
    return counts.repartition("target_id").withColumns(
        {
            f"share_of_{axis}": col("n")
            / F.sum("n").over(Window.partitionBy("target_id", axis))
            for axis in ("label", "prediction")
        }
    )


def compare_with_baselines(scored: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Compare each target's model accuracy with the persistence (previous minute) and majority-class baselines."""
    previous_class = speeds.speed_class(col("previous_speed"), recipe)
    per_label = (
        scored.filter(col("previous_speed").isNotNull())
        .groupBy("target_id", "label")
        .agg(
            count("*").alias("n"),
            _count_correct().alias("model_hits"),
            _count_correct(previous_class).alias("persistence_hits"),
        )
    )
    return per_label.groupBy("target_id").agg(
        F.sum("n").alias("n_samples"),
        (F.sum("model_hits") / F.sum("n")).alias("model_accuracy"),
        (F.sum("persistence_hits") / F.sum("n")).alias("persistence_accuracy"),
        min_by("label", struct(-col("n"), "label")).alias("majority_class"),
        (F.max("n") / F.sum("n")).alias("majority_accuracy"),
    )


def measure_fill_skew(
    grids: DataFrame, targets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Measure training-serving skew per target by scoring the same samples with both fill values."""
    fill_values = {"features": recipe.train_fill, "served_features": recipe.serve_fill}
    scored = _predict_samples(
        _with_current_weights(grids, targets), recipe, **fill_values
    )
    has_missing = col("n_missing") > 0
    train_pred = col("prediction")
    serve_pred = col("served")
    rescored = when(
        has_missing, scoring.predicted_class("served_features", recipe=recipe)
    ).otherwise(train_pred)
    free_flow_differs = speeds.is_free_flowing(
        train_pred, recipe
    ) != speeds.is_free_flowing(serve_pred, recipe)
    per_target = scored.withColumn("served", rescored).groupBy("target_id")
    return per_target.agg(
        count("*").alias("n_samples"),
        count_if(has_missing).alias("n_with_gaps"),
        count_if(train_pred != serve_pred).alias("n_class_changed"),
        count_if(free_flow_differs).alias("n_verdict_changed"),
        _count_correct(train_pred).alias("n_correct_train_fill"),
        _count_correct(serve_pred).alias("n_correct_serve_fill"),
    )


def rank_versions(
    grids: DataFrame,
    span: Span,
    trained: DataFrame,
    relations: DataFrame,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Score each target's usable models on the samples in ``span`` and rank them by number of correct predictions."""
    # Without the checkpoint, the two joins on target would share one shuffle, where Spark cannot split a skewed key.
    candidates = checkpointed(
        models.usable(trained, relations, recipe).select(
            *models.KEY, "trained_at", "weights"
        )
    )
    # Repartition by model so that a target with many models is not scored by a single task.
    grids_with_weights = repartition_for_parallelism(
        grids.join(candidates, "target_id"), "model_id"
    )
    scored = _predict_samples(
        grids_with_weights, recipe, features=recipe.train_fill
    ).filter(span.holds("minute_ts"))
    counts = scored.groupBy(*models.KEY, "trained_at").agg(
        count("*").alias("n_samples"), _count_correct().alias("n_correct")
    )
    rank_order = [desc("n_correct"), desc("trained_at"), desc("model_id")]
    ranked = ranking.add_group_rank(checkpointed(counts), "target_id", rank_order)
    current_models = models.current(trained, recipe).select("model_id", "version")
    return ranked.join(current_models, "model_id", "left").select(
        "model_id",
        "target_id",
        "n_samples",
        "n_correct",
        (col("n_correct") / col("n_samples")).alias("recent_accuracy"),
        col("place").cast("int"),
        col("version").isNotNull().alias("is_current"),
    )


def evaluate_forecasts(
    forecasts: DataFrame, buckets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Compare each target's issued forecasts with the observed outcomes."""
    actuals = classify(buckets, recipe).selectExpr(
        "monitor_id AS target_id",
        "minute_ts AS forecast_ts",
        "speed_class AS label",
        "free_flowing AS flowed",
    )
    predicted_free_flow = col("free_flowing")
    actual_free_flow = col("flowed")
    per_target = forecasts.join(actuals, ["target_id", "forecast_ts"], "left").groupBy(
        "target_id"
    )
    return per_target.agg(
        count("*").alias("n_forecasts"),
        count("label").alias("n_checked"),
        _count_correct().alias("n_exact"),
        count_if(predicted_free_flow & ~actual_free_flow).alias("n_missed_jams"),
        count_if(~predicted_free_flow & actual_free_flow).alias("n_false_alarms"),
        try_divide(_count_correct(), count("label")).alias("accuracy"),
        avg(F.abs(col("prediction") - col("label"))).alias("mean_class_error"),
    )


def evaluate_congestion_transitions(
    forecasts: DataFrame, buckets: DataFrame, recipe: Recipe = STANDARD
) -> DataFrame:
    """Count each target's congestion onsets and clearings that had a forecast, and how many were predicted correctly.

    Traffic rarely changes state, so overall accuracy says little about these transitions, which matter most.
    """
    transitions = traffic.detect_state_changes(buckets, recipe).toDF(
        "target_id", "forecast_ts", "is_onset"
    )
    is_onset = col("is_onset")
    predicted_free_flow = col("free_flowing")
    per_target = forecasts.join(transitions, ["target_id", "forecast_ts"]).groupBy(
        "target_id"
    )
    return per_target.agg(
        count_if(is_onset).alias("n_onsets"),
        count_if(is_onset & ~predicted_free_flow).alias("n_onsets_foreseen"),
        count_if(~is_onset).alias("n_clearings"),
        count_if(~is_onset & predicted_free_flow).alias("n_clearings_foreseen"),
    )


def calibration_curve(
    scored: DataFrame, n_bins: int = 10, recipe: Recipe = STANDARD
) -> DataFrame:
    """Bin samples by predicted free-flow probability and compute the observed free-flow rate of each bin."""
    free_class_probs = F.slice(
        scoring.softmax("scores"), recipe.free_above + 2, recipe.n_classes
    )
    free_flow_prob = F.round(
        aggregate(free_class_probs, lit(0.0), lambda acc, p: acc + p), 9
    )
    actual_free_flow = speeds.is_free_flowing(col("label"), recipe).cast("double")
    with_probs = scored.withColumn(
        "scores", scoring.class_scores(recipe=recipe)
    ).withColumn("chance", free_flow_prob)
    return with_probs.groupBy(
        least(floor(col("chance") * n_bins), lit(n_bins - 1)).cast("int").alias("bin")
    ).agg(
        count("*").alias("n_samples"),
        avg("chance").alias("mean_chance"),
        avg(actual_free_flow).alias("free_share"),
        avg((col("chance") - actual_free_flow) ** 2).alias("brier_score"),
    )
