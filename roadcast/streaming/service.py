"""End-to-end service that runs ingestion, training and forecasting over one directory of tables."""

from __future__ import annotations

import time
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions import clock
from roadcast.jobs.forecast import forecast_after
from roadcast.jobs.train import label_span, train_models
from roadcast.operators import features, forecasts, models
from roadcast.operators.spans import Span, get_covering_spans
from roadcast.recipe import STANDARD, Recipe
from roadcast.sources.commits import CommitLog
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable
from roadcast.streaming.ingest import start_ingest
from roadcast.streaming.schedule import Schedule, await_queries


class ForecastService:
    """Produces forecasts from messages for the given relations, storing all tables and checkpoints under ``folder``.

    The retraining and forecasting stages each record the last minute store ``commit`` they processed and the latest
    training cutoff minute (``trained``) at that point.
    """

    def __init__(
        self, folder: str, relations: DataFrame, recipe: Recipe = STANDARD
    ) -> None:
        spark = relations.sparkSession
        self.relations, self.recipe = relations, recipe
        self.checkpoint = f"{folder}/checkpoint"
        self.quarantine = f"{folder}/quarantine"
        self.minutes = MinuteStore(spark, f"{folder}/minutes")
        self.metrics = SnapshotTable(spark, f"{folder}/metrics")
        self.registry = ModelRegistry(spark, f"{folder}/registry")
        self.forecasts = ForecastStore(spark, f"{folder}/forecasts")
        self._retrained = CommitLog(spark, f"{self.checkpoint}/retrained")
        self._forecast = CommitLog(spark, f"{self.checkpoint}/forecast")

    def run_once(self, messages: DataFrame) -> DataFrame:
        """Ingest all available messages, train on the last hour, and forecast the next minute.

        Safe to rerun after an interruption in any stage. Returns each target's training result and forecast.
        """
        await_queries(
            start_ingest(
                messages,
                self.minutes,
                self.quarantine,
                Schedule(self.checkpoint, catch_up=True),
            )
        )
        as_of = self.minutes.latest_minute()
        report = train_models(
            self.minutes,
            self.relations,
            self.registry,
            self.metrics,
            as_of,
            recipe=self.recipe,
        )

        current_models = self.registry.current()
        forecast_ts = clock.shift_minutes(clock.timestamp_literal(as_of), 1)
        predictions = forecast_after(
            as_of,
            self.minutes,
            self.relations,
            current_models,
            self.forecasts,
            recipe=self.recipe,
        )
        return (
            report.select(
                "target_id", forecast_ts.alias("forecast_ts"), "n_samples", "accuracy"
            )
            .join(current_models.select("target_id", "weights"), "target_id", "left")
            .join(
                predictions.select("target_id", "prediction", "free_flowing"),
                "target_id",
                "left",
            )
        )

    def start(
        self, messages: DataFrame, retrain_minutes: int = 60, trigger_seconds: int = 5
    ) -> list[StreamingQuery]:
        """Run ingestion, retraining and forecasting concurrently until they are stopped.

        Training and forecasting poll the minute store as separate queries, so a slow fit blocks neither ingestion nor
        forecasting. An accepted model is served from the next batch, and forecasts made during its fit are recomputed.
        """
        if (
            not self.registry.current()
            .filter(col("recipe") != self.recipe.saved())
            .isEmpty()
        ):
            raise ValueError(
                "the registry holds models of another recipe; start the service with theirs"
            )
        schedule = Schedule(self.checkpoint, trigger_seconds=trigger_seconds)
        return [
            *start_ingest(messages, self.minutes, self.quarantine, schedule),
            schedule.follow(
                "retraining", self._retrained, partial(self._retrain, retrain_minutes)
            ),
            schedule.follow("forecasting", self._forecast, self._refresh),
        ]

    def drain(self, queries: list[StreamingQuery]) -> None:
        """Block until the queries returned by ``start`` have processed all available messages."""
        queries[0].processAllAvailable()
        ingest_commit = self.minutes.log.latest()[0]
        while True:
            retrain_state = self._retrained.latest()[1]
            forecast_state = self._forecast.latest()[1]
            is_caught_up = (
                min(retrain_state.get("commit", 0), forecast_state.get("commit", 0))
                >= ingest_commit
            )
            if is_caught_up and forecast_state.get("trained") == retrain_state.get(
                "trained"
            ):
                return
            for query in queries:
                if not query.isActive:
                    raise query.exception() or RuntimeError("the service was stopped")
            time.sleep(0.1)

    def catch_up(self, messages: DataFrame, retrain_minutes: int = 60) -> None:
        """Run the service until its backlog is processed, then stop it."""
        queries = self.start(messages, retrain_minutes, trigger_seconds=1)
        try:
            self.drain(queries)
        finally:
            for query in queries:
                query.stop()

    def _retrain(self, retrain_minutes: int, previous_state: dict) -> dict:
        """Retrain whenever the data enters a new retraining period, using the complete minutes before it."""
        latest_commit = self.minutes.log.latest()[0]
        last_cutoff_micros = previous_state.get("trained")
        if latest_commit == previous_state.get("commit", 0):
            return previous_state
        period_start = clock.period_start("minute_ts", retrain_minutes * clock.MINUTE)
        changed_buckets = self.minutes.written_since(
            previous_state.get("commit", 0) + 1
        )
        for (cutoff_micros,) in sorted(
            changed_buckets.select(unix_micros(clock.shift_minutes(period_start, -1)))
            .distinct()
            .collect()
        ):
            as_of = Span.of_micros(cutoff_micros, cutoff_micros).last
            if (
                last_cutoff_micros is None or cutoff_micros > last_cutoff_micros
            ) and self.minutes.parts(label_span(as_of, self.recipe)):
                train_models(
                    self.minutes,
                    self.relations,
                    self.registry,
                    self.metrics,
                    as_of,
                    recipe=self.recipe,
                )
                last_cutoff_micros = cutoff_micros
        return {"commit": latest_commit, "trained": last_cutoff_micros}

    def _refresh(self, previous_state: dict) -> dict:
        """Recompute forecasts affected by new buckets or models, each with the latest model trained before its minute."""
        new_state = {
            "commit": self.minutes.log.latest()[0],
            "trained": self._retrained.latest()[1].get("trained"),
        }
        if new_state == previous_state or self.registry.pointers.read() is None:
            return new_state
        changed_buckets = self.minutes.written_since(
            previous_state.get("commit", 0) + 1
        )
        recipe = self.recipe
        if new_state["trained"] != previous_state.get("trained"):
            since_last_training = Span.of_micros(
                previous_state.get("trained"), None
            ).shifted(-recipe.lags, 0)
            changed_buckets = changed_buckets.union(
                self.minutes.writes(since_last_training).select(
                    *changed_buckets.columns
                )
            )
        if spans := get_covering_spans(changed_buckets, "minute_ts"):
            masks = forecasts.affected_masks(changed_buckets, self.relations, recipe)
            history = self.minutes.buckets(
                *(span.shifted(1 - recipe.lags, recipe.lags - 1) for span in spans)
            )
            grids = features.build_request_grids(masks, history, self.relations, recipe)
            grids_with_models = models.join_models_as_of(
                grids, self._models_after(spans[0].first), self.relations, recipe
            )
            self.forecasts.upsert(
                forecasts.predict_grids(
                    grids_with_models.filter(col("weights").isNotNull()), recipe
                )
            )
        return new_state

    def _models_after(self, minute: datetime) -> DataFrame:
        """Return candidate models for times after ``minute``, with ``trained_at`` shifted to their first unseen minute.

        The current models are sufficient for live traffic. Older versions are only needed when processing a backlog.
        """
        candidates = self.registry.current()
        if not candidates.filter(
            col("trained_at") > clock.timestamp_literal(minute)
        ).isEmpty():
            candidates = self.registry.models.read()
        return candidates.withColumn("trained_at", clock.shift_minutes("trained_at", 1))
