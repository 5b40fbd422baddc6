"""Batch forecast jobs.

Models are served with their saved recipe. The ``recipe`` argument is the fallback for models saved without one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from roadcast.functions import clock
from roadcast.operators import forecasts, models
from roadcast.operators.relations import (
    get_target_monitor_pairs,
    select_targets,
    filter_servable_targets,
)
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteSource, read_buckets_for_hours
from roadcast.sources.tables import SnapshotTable, empty_dataframe


def forecast_requested_minutes(
    requested: DataFrame,
    minute_source: MinuteSource,
    targets_by_recipe: models.ServedTargetsByRecipe,
) -> DataFrame:
    """Forecast each distinct (``target_id``, ``forecast_ts``) pair, reading only the required monitors and hours."""
    masks = checkpointed(forecasts.build_request_masks(requested))
    max_lags = max(recipe.lags for recipe in targets_by_recipe)
    history = read_buckets_for_hours(
        minute_source,
        forecasts.required_monitor_hours(
            masks, _union_all(targets_by_recipe.values()), max_lags
        ),
    )
    return _union_all(
        [
            forecasts.predict(masks, history, targets, recipe)
            for recipe, targets in targets_by_recipe.items()
        ]
    )


def process_forecast_requests(
    requests: DataFrame,
    minute_source: MinuteSource,
    relations: DataFrame,
    current_models: DataFrame,
    store: ForecastStore,
    rejects: SnapshotTable,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Forecast and store every minute covered by a valid request, and write invalid requests to ``rejects``.

    Returns the stored forecasts, plus rows with a null prediction for targets without a usable model.
    """
    invalid_requests = forecasts.validate(requests, relations).filter(
        col("status") != "ok"
    )
    rejects.replace(
        invalid_requests.select(
            *requests.columns, col("status").alias("reason")
        ).distinct()
    )
    targets_by_recipe = models.group_targets_by_recipe(
        relations, current_models, recipe
    )
    return _store_forecasts(
        forecast_requested_minutes(
            forecasts.asked_minutes(requests, relations),
            minute_source,
            targets_by_recipe,
        ),
        store,
    )


def forecast_minute(
    minute_source: MinuteSource,
    relations: DataFrame,
    current_models: DataFrame,
    store: ForecastStore,
    minute: datetime | None = None,
    targets: Sequence[str] | None = None,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Forecast and store one minute. Defaults to all targets and the minute after the latest data."""
    start, horizon = (minute, 0) if minute else (minute_source.latest_minute(), 1)
    return forecast_after(
        start, minute_source, relations, current_models, store, targets, recipe, horizon
    )


def forecast_after(
    start: datetime | None,
    minute_source: MinuteSource,
    relations: DataFrame,
    current_models: DataFrame,
    store: ForecastStore,
    targets: Sequence[str] | None = None,
    recipe: Recipe = STANDARD,
    horizon: int = 1,
) -> DataFrame:
    """Compute and store forecasts for ``horizon`` minutes after ``start``. Returns no rows if ``start`` is None."""
    if start is None:
        return empty_dataframe(store.spark, store.schema)
    relations = filter_servable_targets(select_targets(relations, targets))
    targets_by_recipe = models.group_targets_by_recipe(
        relations, current_models, recipe
    )
    forecast_ts = clock.shift_minutes(clock.timestamp_literal(start), horizon)

    monitors = get_target_monitor_pairs(_union_all(targets_by_recipe.values())).select(
        "monitor_id"
    )
    span = Span(start, start).shifted(
        horizon - max(model_recipe.lags for model_recipe in targets_by_recipe),
        horizon - 1,
    )
    history = minute_source.buckets(
        span, wanted=monitors if targets is None else broadcast(monitors)
    )
    predictions = [
        forecasts.predict_minute(forecast_ts, history, group, model_recipe)
        for model_recipe, group in targets_by_recipe.items()
    ]
    return _store_forecasts(_union_all(predictions), store)


def forecast_from_registry(
    registry: ModelRegistry,
    minute_source: MinuteSource,
    store: ForecastStore,
    rejects: SnapshotTable,
    minute: datetime | None = None,
    targets: Sequence[str] | None = None,
) -> DataFrame:
    """Forecast one minute with each model's saved neighbors. Models that do not match their recipe go to ``rejects``."""
    current_models = select_targets(registry.current(), targets)
    relations = current_models.select("target_id", "neighbors")
    usable_targets = models.filter_usable_targets(
        _union_all(models.group_targets_by_recipe(relations, current_models).values())
    )
    rejects.replace(
        current_models.join(usable_targets, "target_id", "left_anti").drop("weights")
    )
    return forecast_minute(
        minute_source,
        usable_targets.select(*relations.columns),
        current_models,
        store,
        minute,
        targets,
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _store_forecasts(df: DataFrame, store: ForecastStore) -> DataFrame:
    """Upsert forecasts. Null predictions are returned but not stored, so they cannot overwrite earlier forecasts."""
    df = checkpointed(df)
    is_null = col("prediction").isNull()
    return store.written_since(store.upsert(df.filter(~is_null))).unionByName(
        df.filter(is_null)
    )
