"""Queries for the training job, the model registry and experiments with alternative recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from roadcast.jobs import experiments
from roadcast.jobs.train import train_models
from roadcast.operators import models
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.tables import SnapshotTable


def train_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one speed classifier per target on the last hour, and register those that pass the accuracy gate."""
    data = Inputs(spark, data_dir)
    out = new_output_path(spark, "training")
    registry = ModelRegistry(spark, f"{out}/registry")
    metrics = SnapshotTable(spark, f"{out}/metrics")
    return train_models(data.minutes, data.relations, registry, metrics).drop(
        "converged"
    )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish previously trained models to a registry and report each as current, superseded or rejected."""
    trained = Inputs(spark, data_dir).table("trained_models")
    registry = ModelRegistry(spark, new_output_path(spark, "registry"))
    registry.publish(trained)

    saved = registry.models.read().select(*models.KEY, "version")
    current = registry.current().select(*models.KEY, lit(True).alias("is_current"))
    was_saved = col("version").isNotNull()
    status = (
        when(col("is_current"), "current")
        .when(was_saved, "superseded")
        .otherwise("rejected")
    )
    joined = trained.join(saved, models.KEY, "left").join(current, models.KEY, "left")
    return joined.select("model_id", "target_id", "version", status.alias("status"))


def retrain_and_update_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain against an existing registry and report whether each target's model was updated or kept."""
    data = Inputs(spark, data_dir)
    out = new_output_path(spark, "retraining")
    registry = ModelRegistry(spark, f"{out}/registry")
    registry.publish(data.table("trained_models"))

    before = registry.current().selectExpr("target_id", "version AS previous_version")
    report = train_models(
        data.minutes, data.relations, registry, SnapshotTable(spark, f"{out}/metrics")
    )
    after = registry.current().selectExpr("target_id", "version AS current_version")

    outcome = (
        when(col("accepted"), "updated")
        .when(col("previous_version").isNotNull(), "kept")
        .otherwise("none")
    )
    compared = (
        report.join(before, "target_id", "left")
        .join(after, "target_id", "left")
        .withColumn("outcome", outcome)
    )
    return compared.select(
        "target_id",
        "previous_version",
        "n_samples",
        "accuracy",
        "outcome",
        "current_version",
    )


def fit_full_history_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each target's classifier on its full history instead of one hour, and save it."""
    data = Inputs(spark, data_dir)
    model_table = SnapshotTable(spark, new_output_path(spark, "models"))
    return experiments.fit_on_all_history(data.buckets, data.relations, model_table)


def train_eleven_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit classifiers for high-speed roads, with eleven speed classes and an intercept to capture absolute speed."""
    data = Inputs(spark, data_dir)
    return experiments.fit_for_fast_roads(data.buckets, data.relations)


def train_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one classifier for all five-monitor targets, so that those with little data also get forecasts."""
    data = Inputs(spark, data_dir)
    model_table = SnapshotTable(spark, new_output_path(spark, "model"))
    return experiments.fit_shared_model(data.buckets, data.relations, model_table)


def hourly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on each hour and forecast the next. Unlike a random split, this never tests on the training period."""
    data = Inputs(spark, data_dir)
    return experiments.backtest_hourly(data.buckets, data.relations)


def tune_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the training window length, number of lags and use of an intercept for each target."""
    data = Inputs(spark, data_dir)
    return experiments.tune_hyperparameters(data.minutes, data.relations)


def forecast_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last hour's speeds in km/h, using a per-target linear filter fitted on earlier data."""
    data = Inputs(spark, data_dir)
    return experiments.regress_speeds(data.minutes, data.relations)
