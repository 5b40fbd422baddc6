"""Streaming jobs that serve forecasts and evaluate them against observed traffic."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions import clock, speeds
from roadcast.jobs.forecast import forecast_requested_minutes
from roadcast.operators import buckets, forecasts, logs, models
from roadcast.operators.buckets import TOTAL_COLUMNS
from roadcast.operators.messages import decode
from roadcast.operators.spans import ALL_TIME, Span, get_covering_spans
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import checkpointed, staged
from roadcast.sources.commits import BatchId
from roadcast.sources.stores import ForecastStore, MinuteSource, MinuteStore
from roadcast.sources.tables import KeyedTable, Table
from roadcast.streaming.ingest import start_bucket_aggregation
from roadcast.streaming.schedule import Schedule
from roadcast.streaming.totals import start_running_totals

# Loads each target's current model. It is called for every batch, so ``ModelRegistry.current`` picks up new ones.
# The models are only reloaded when it returns a different DataFrame object.
ModelLoader = Callable[[], DataFrame]


class ForecastResponses(Table):
    """One response per request, partitioned by the requested forecast time."""

    schema = (
        "request_id bigint, target_id string, forecast_ts timestamp, "
        "status string, prediction int, free_flowing boolean"
    )
    time = "forecast_ts"


class ForecastsAndSpeeds(KeyedTable):
    """Aggregation state per target and minute: the latest forecast, the observed traffic totals, or both."""

    schema = (
        "target_id string, forecast_ts timestamp, "
        "write_id bigint, prediction int, speed_sum bigint, vehicle_count bigint"
    )
    key = forecasts.KEY
    time = "forecast_ts"


class ForecastOutcomes(KeyedTable):
    """Forecasts with their actual outcomes. A null ``prediction`` is a tombstone left by an invalid write."""

    schema = "target_id string, forecast_ts timestamp, prediction int, actual_class int, verdict_right boolean"
    key = forecasts.KEY
    time = "forecast_ts"

    def standing(self, span: Span = ALL_TIME) -> DataFrame:
        return self.read(span).filter(col("prediction").isNotNull())


def start_live_forecasts(
    messages: DataFrame,
    relations: DataFrame,
    load_models: ModelLoader,
    minute_store: MinuteStore,
    forecast_store: ForecastStore,
    schedule: Schedule,
    recipe: Recipe = STANDARD,
) -> list[StreamingQuery]:
    """Aggregate messages into ``minute_store`` and recompute only the forecasts whose feature vectors changed."""
    load_served_targets = _make_served_targets_loader(relations, load_models, recipe)

    def refresh_forecasts(changed_buckets: DataFrame, spans: list[Span]) -> None:
        prediction_dfs = []
        for model_recipe, targets in load_served_targets().items():
            targets = models.filter_usable_targets(targets)
            history = minute_store.buckets(
                *(
                    span.shifted(1 - model_recipe.lags, model_recipe.lags - 1)
                    for span in spans
                )
            )
            prediction_dfs.append(
                forecasts.predict(
                    forecasts.affected_masks(changed_buckets, targets, model_recipe),
                    history,
                    targets,
                    model_recipe,
                )
            )
        forecast_store.upsert(reduce(DataFrame.union, prediction_dfs))

    return [
        start_bucket_aggregation(
            decode(messages), minute_store, schedule, then=refresh_forecasts
        )
    ]


def start_request_serving(
    requests: DataFrame,
    minute_source: MinuteSource,
    relations: DataFrame,
    load_models: ModelLoader,
    responses: ForecastResponses,
    schedule: Schedule,
    recipe: Recipe = STANDARD,
) -> list[StreamingQuery]:
    """Write one response for each forecast request.

    Requests are deduplicated against the response table, so arbitrarily late duplicates are detected. A duplicate has
    the same forecast minute as the original, so only the hourly partitions requested by the batch are scanned.
    """
    load_served_targets = _make_served_targets_loader(relations, load_models, recipe)

    def serve_new_requests(batch_df: DataFrame, batch_id: BatchId) -> None:
        validated = checkpointed(forecasts.validate(batch_df.distinct(), relations))
        if not (
            spans := get_covering_spans(
                validated, coalesce("forecast_ts", clock.timestamp_literal(clock.EPOCH))
            )
        ):
            return
        new_requests = validated.join(
            responses.writes(*spans), "request_id", "left_anti"
        )
        is_valid = col("status") == "ok"
        predictions = new_requests.join(
            forecast_requested_minutes(
                new_requests.filter(is_valid), minute_source, load_served_targets()
            ),
            forecasts.KEY,
            "left",
        )
        status = when(is_valid & col("prediction").isNull(), "no_model").otherwise(
            col("status")
        )
        responses.append(predictions.withColumn("status", status), batch_id)

    return [schedule.for_each_batch("answers", requests, serve_new_requests)]


def start_outcomes(
    forecast_log: DataFrame,
    messages: DataFrame,
    state_table: ForecastsAndSpeeds,
    outcomes: ForecastOutcomes,
    schedule: Schedule,
    recipe: Recipe = STANDARD,
) -> list[StreamingQuery]:
    """Match a stream of forecast writes to the traffic observed in a message stream, and upsert the outcomes.

    A stream-stream join cannot update a match when either side changes. Instead, both streams feed one aggregation
    keyed by target and minute, which accepts events in any order.
    """

    def upsert_outcomes(changed_totals: DataFrame, _spans: list[Span]) -> None:
        actual_class = speeds.speed_class(speeds.mean_speed(), recipe)
        is_correct = speeds.is_free_flowing(
            col("prediction"), recipe
        ) == speeds.is_free_flowing(actual_class, recipe)
        matched = changed_totals.filter(
            col("write_id").isNotNull() & col("vehicle_count").isNotNull()
        )
        outcomes.upsert(
            matched.withColumns(
                {"actual_class": actual_class, "verdict_right": is_correct}
            )
        )

    vehicle_buckets = buckets.to_single_vehicle_buckets(decode(messages), "arrived_at")
    traffic = vehicle_buckets.selectExpr(
        "monitor_id AS target_id", "minute_ts AS forecast_ts", *TOTAL_COLUMNS
    )
    events = logs.parse_forecast_writes(forecast_log).unionByName(
        traffic, allowMissingColumns=True
    )
    agg_exprs = [*logs.last_write("prediction"), *buckets.sums(*TOTAL_COLUMNS)]
    return [
        start_running_totals(
            events, agg_exprs, state_table, schedule, then=upsert_outcomes
        )
    ]


def _make_served_targets_loader(
    relations: DataFrame, load_models: ModelLoader, recipe: Recipe
) -> Callable[[], models.ServedTargetsByRecipe]:
    @lru_cache(maxsize=1)
    def resolve_targets(current_models: DataFrame) -> models.ServedTargetsByRecipe:
        return {
            model_recipe: staged(targets)
            for model_recipe, targets in models.group_targets_by_recipe(
                relations, current_models, recipe
            ).items()
        }

    return lambda: resolve_targets(load_models())
