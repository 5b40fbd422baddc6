"""Streaming alerts for when a monitor becomes congested and when the congestion clears.

Alerts for a minute are written only once it closes, which happens when a reading for a later minute is processed or a
catch-up run ends. A late reading can invalidate an alert, and with it the monitor's next alert. That monitor's alerts
are therefore recomputed from the affected minute onwards, and only the changes are upserted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions import clock, speeds
from roadcast.operators import buckets, series
from roadcast.operators.messages import decode
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import staged
from roadcast.sources.commits import CommitLog
from roadcast.sources.stores import MinuteStore
from roadcast.sources.tables import KeyedTable
from roadcast.streaming.ingest import start_bucket_aggregation
from roadcast.streaming.schedule import Schedule, await_queries

_MICROS_PER_MINUTE = clock.MINUTE * 10**6


class Alerts(KeyedTable):
    """Alerts keyed by monitor and minute. A null ``alert`` is a tombstone for a retracted alert."""

    schema = "monitor_id string, minute_ts timestamp, alert string, mean_speed double"
    key = buckets.KEY
    time = "minute_ts"

    def standing(self, *spans: Span) -> DataFrame:
        return self.read(*spans).filter(col("alert").isNotNull())


def start_alerts(
    messages: DataFrame,
    minute_store: MinuteStore,
    alerts: Alerts,
    schedule: Schedule,
    recipe: Recipe = STANDARD,
) -> list[StreamingQuery]:
    """Start aggregating messages into ``minute_store`` and updating ``alerts`` for closed minutes.

    In catch-up mode, block until the run has finished and its last minute is closed.
    """
    state_cache = _MonitorStateCache(alerts)
    progress_log = CommitLog(alerts.spark, f"{schedule.checkpoint}/open-minute")

    def recompute_alerts(span: Span, monitors: DataFrame) -> None:
        monitors = monitors.select("monitor_id").distinct()
        prior_states = monitors.join(
            state_cache.before(span.first), "monitor_id", "left"
        )
        new_alerts = _build_state_change_alerts(
            minute_store.buckets(span, wanted=monitors),
            prior_states,
            span.first,
            recipe,
        )
        stored_alerts = (
            alerts.standing(span)
            .join(monitors, "monitor_id")
            .toDF(*buckets.KEY, "was", "was_speed")
        )
        is_unchanged = col("alert").eqNullSafe(col("was")) & col(
            "mean_speed"
        ).eqNullSafe(col("was_speed"))
        alerts.upsert(
            new_alerts.join(stored_alerts, buckets.KEY, "full").filter(~is_unchanged)
        )

    def after_batch(changed_buckets: DataFrame, spans: list[Span]) -> None:
        version, metadata = progress_log.latest()
        first_minute = clock.to_epoch_micros(spans[0].first)
        last_minute = clock.to_epoch_micros(spans[-1].last)
        prev_open_minute = metadata.get("open", first_minute)
        open_minute = max(prev_open_minute, last_minute)
        if min(first_minute, prev_open_minute) < open_minute:
            closed_span = Span.of_micros(
                min(first_minute, prev_open_minute), open_minute - _MICROS_PER_MINUTE
            )
            newly_closed = minute_store.writes(
                Span.of_micros(prev_open_minute, open_minute - _MICROS_PER_MINUTE)
            ).select(*changed_buckets.columns)
            recompute_alerts(
                closed_span,
                changed_buckets.filter(closed_span.holds("minute_ts")).union(
                    newly_closed
                ),
            )
        if open_minute != metadata.get("open"):
            progress_log.commit(version + 1, {"open": open_minute})

    def close_last_minute() -> None:
        version, metadata = progress_log.latest()
        open_span = Span.of_micros(metadata.get("open"), metadata.get("open"))
        if metadata and not (monitors := minute_store.writes(open_span)).isEmpty():
            recompute_alerts(open_span, monitors)
            progress_log.commit(
                version + 1, {"open": metadata["open"] + _MICROS_PER_MINUTE}
            )

    queries = [
        start_bucket_aggregation(
            decode(messages), minute_store, schedule, then=after_batch
        )
    ]
    if schedule.catch_up:
        await_queries(queries)
        close_last_minute()
    return queries


def _build_state_change_alerts(
    minute_buckets: DataFrame, prior_states: DataFrame, start: datetime, recipe: Recipe
) -> DataFrame:
    """Return an alert for each bucket that changes its monitor's ``congested`` state, given the states before ``start``."""
    initial_states = prior_states.select(
        "monitor_id",
        clock.shift_minutes(clock.timestamp_literal(start), -1).alias("minute_ts"),
        coalesce("congested", lit(False)).alias("congested"),
    )
    observed_states = minute_buckets.withColumn(
        "congested", speeds.is_congested(col("mean_speed"), recipe)
    )
    timeline = observed_states.unionByName(initial_states, allowMissingColumns=True)
    first_speed = min_by("mean_speed", "first_minute").alias("mean_speed")
    state_runs = series.find_state_runs(
        timeline, col("congested"), [first_speed], across_gaps=True
    )
    alert = when(col("state"), "congested").otherwise("cleared").alias("alert")
    new_runs = state_runs.filter(Span(start).holds("first_minute"))
    return new_runs.select(
        "monitor_id", col("first_minute").alias("minute_ts"), alert, "mean_speed"
    )


class _MonitorStateCache:
    """Cache for looking up each monitor's state just before a given minute, based on its latest alert.

    States are cached as of a cutoff (``mark``) that lags the stream by one to two hours. A full scan of the alerts
    table is needed only after a restart, or for a late reading that precedes the cutoff.
    """

    def __init__(self, alerts: Alerts) -> None:
        self.alerts = alerts
        self.mark: datetime | None = None
        self.states: DataFrame | None = None

    def before(self, minute: datetime) -> DataFrame:
        if self.mark and minute < self.mark:
            self.mark = None
        if not self.mark or not Span.ending(minute, 2 * clock.MINUTES_PER_HOUR).meets(
            Span(self.mark, self.mark)
        ):
            cutoff = Span.ending(minute, clock.MINUTES_PER_HOUR).first or minute
            self.mark, self.states = cutoff, staged(self._rolled_to(cutoff))
        return self._rolled_to(minute)

    def _rolled_to(self, minute: datetime) -> DataFrame:
        recent_alerts = self.alerts.standing(Span(self.mark, minute)).filter(
            col("minute_ts") < clock.timestamp_literal(minute)
        )
        state_changes = recent_alerts.select(
            *buckets.KEY, (col("alert") == "congested").alias("congested")
        )
        latest_values = [
            F.max("minute_ts").alias("minute_ts"),
            max_by("congested", "minute_ts").alias("congested"),
        ]
        return (
            (state_changes.union(self.states) if self.mark else state_changes)
            .groupBy("monitor_id")
            .agg(*latest_values)
            .filter("congested")
        )
