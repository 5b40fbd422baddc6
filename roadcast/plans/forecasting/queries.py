"""Queries that validate requests, build feature vectors and generate forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from roadcast.functions import clock
from roadcast.jobs import forecast, outlook, train
from roadcast.operators import forecasts, logs, models, relations
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import CellStore, ForecastStore, read_buckets_for_hours
from roadcast.sources.tables import SnapshotTable
from roadcast.streaming.service import ForecastService


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, parse and validate requests, giving the reason for any that cannot be served."""
    inputs = Inputs(spark, data_dir)
    return forecasts.validate(
        inputs.table("forecast_requests").distinct(), inputs.relations
    ).drop("request_time")


def neighbor_day_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute buckets of all listed monitors for each requested target and day."""
    inputs = Inputs(spark, data_dir)
    target_days = inputs.asked_minutes.select(
        "target_id", clock.utc_date("forecast_ts").alias("day")
    ).distinct()
    monitor_days = relations.explode_neighbors(
        target_days.join(inputs.relations, "target_id")
    )
    monitor_hours = monitor_days.withColumn(
        "hour", explode(sequence(lit(0), lit(clock.DAY // clock.HOUR - 1)))
    )
    hour_start = clock.make_minute(col("day"), col("hour"), lit(0))
    buckets = read_buckets_for_hours(
        inputs.minutes, monitor_hours.withColumn("hour_start", hour_start)
    )
    joined = monitor_days.join(
        buckets.withColumn("day", clock.utc_date("minute_ts")), ["monitor_id", "day"]
    )
    return joined.select(
        "target_id", "pos", "minute_ts", "monitor_id", "vehicle_count", "mean_speed"
    )


def serving_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for each requested forecast and report how much of it was imputed."""
    inputs = Inputs(spark, data_dir)
    return forecasts.serving_vectors(
        forecasts.build_request_masks(inputs.asked_minutes),
        inputs.asked_buckets,
        inputs.relations,
    )


def forecast_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and store the speed class and free-flow flag for each requested target and minute."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "forecast")
    store = ForecastStore(spark, f"{output_dir}/forecasts")
    rejects = SnapshotTable(spark, f"{output_dir}/rejects")
    requests = inputs.table("forecast_requests")
    stored_forecasts = forecast.process_forecast_requests(
        requests,
        inputs.minutes,
        inputs.relations,
        inputs.current_models,
        store,
        rejects,
    )
    return stored_forecasts.drop("n_missing")


def forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store forecasts for all targets for the minute after the latest data."""
    inputs = Inputs(spark, data_dir)
    store = ForecastStore(spark, new_output_path(spark, "forecasts"))
    return forecast.forecast_minute(
        inputs.minutes, inputs.relations, inputs.current_models, store
    )


def forecast_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five minutes ahead recursively, using each minute's predictions as features for the next."""
    inputs = Inputs(spark, data_dir)
    as_of = inputs.minutes.latest_minute()
    recent_buckets = inputs.minutes.buckets(Span.ending(as_of, STANDARD.lags - 1))
    return forecasts.predict_recursively(
        recent_buckets, inputs.served_targets, as_of, steps=5
    )


def merge_forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested forecasts into the cells of the existing key-value forecast store."""
    inputs = Inputs(spark, data_dir)
    store = CellStore(spark, new_output_path(spark, "cells"))
    store.upsert(logs.latest_cells(inputs.table("forecast_store")))
    targets_by_recipe = {STANDARD: models.filter_usable_targets(inputs.served_targets)}
    return store.merge(
        logs.forecasts_as_cells(
            forecast.forecast_requested_minutes(
                inputs.asked_minutes, inputs.minutes, targets_by_recipe
            )
        )
    )


def forecast_by_saved_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models for motorways and other roads with separate recipes, then forecast both using only the registry."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "recipes")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    as_of = inputs.minutes.latest_minute()
    reports = []
    for recipe, recipe_relations in train.split_relations_by_recipe(
        inputs.relations, inputs.table("monitor_sites")
    ).items():
        metrics = SnapshotTable(
            spark, f"{output_dir}/metrics-{recipe.n_classes}-classes"
        )
        report = train.train_models(
            inputs.minutes, recipe_relations, registry, metrics, as_of, recipe=recipe
        ).filter("n_samples > 0")
        recipe_cols = lit(recipe.n_classes).alias("n_classes"), lit(recipe.lags).alias(
            "lags"
        )
        fitted_models = models.split_intercepts(report, recipe)
        reports.append(
            fitted_models.select(
                "target_id",
                *recipe_cols,
                "n_train",
                "weights",
                "intercepts",
                "accuracy",
            )
        )

    store = ForecastStore(spark, f"{output_dir}/forecasts")
    incompatible_models = SnapshotTable(spark, f"{output_dir}/misfits")
    predictions = forecast.forecast_from_registry(
        registry, inputs.minutes, store, incompatible_models
    )
    trained_models = reduce(DataFrame.union, reports).withColumn(
        "forecast_ts", clock.shift_minutes(clock.timestamp_literal(as_of), 1)
    )
    return trained_models.join(
        predictions.select("target_id", "prediction", "free_flowing"),
        "target_id",
        "left",
    )


def day_ahead_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitor's speed for every minute of the next day, based on the same weekday in previous weeks."""
    return outlook.write_outlook(
        Inputs(spark, data_dir).history, new_output_path(spark, "outlook")
    )


def messages_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end from a cold start: ingest the topic, train on its last hour, and forecast the next minute."""
    inputs = Inputs(spark, data_dir)
    return ForecastService(
        new_output_path(spark, "service"), inputs.relations
    ).run_once(inputs.stream("traffic_messages"))
