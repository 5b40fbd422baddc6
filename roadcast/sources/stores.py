"""Storage for minute buckets and forecasts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from roadcast.functions import cells, clock
from roadcast.operators import buckets, forecasts, logs
from roadcast.operators.spans import (
    ALL_TIME,
    Span,
    any_of,
    get_covering_spans,
    in_any_span,
    get_time_span,
)
from roadcast.runtime import staged
from roadcast.sources.tables import KeyedTable


class MinuteSource(Protocol):
    """Interface for reading the minute buckets used in training and forecasting."""

    def buckets(self, *spans: Span, wanted: DataFrame | None = None) -> DataFrame:
        """Return buckets with mean speeds in ``spans`` (default: all). See ``buckets.filter_monitors`` for ``wanted``."""

    def days(self) -> list[Span]:
        """Return one span per UTC day with writes, in order. Each starts at midnight and covers that day's buckets."""

    def latest_minute(self) -> datetime | None:
        """Return the latest minute for which any monitor has a bucket."""


class MinuteStore(KeyedTable):
    """Typed minute buckets, partitioned by day and hour."""

    schema = (
        "monitor_id string, minute_ts timestamp, speed_sum bigint, vehicle_count bigint"
    )
    key = buckets.KEY
    time = "minute_ts"

    def buckets(self, *spans: Span, wanted: DataFrame | None = None) -> DataFrame:
        return buckets.with_mean_speed(
            self.read(*spans, narrow=lambda df: buckets.filter_monitors(df, wanted))
        )

    def cells(self, *spans: Span) -> DataFrame:
        """Return the buckets in key-value format."""
        return buckets.as_cells(self.buckets(*spans))

    def latest_minute(self) -> datetime | None:
        parts = (part for day in self.days()[::-1] for part in self.parts(day)[::-1])
        return _latest_minute(
            self, (Span.of_period(part.start, self.partition_seconds) for part in parts)
        )


@dataclass(frozen=True)
class MinuteLog:
    """Minute buckets read directly from the write log of a key-value store."""

    log: DataFrame

    def buckets(self, *spans: Span, wanted: DataFrame | None = None) -> DataFrame:
        spans = spans or (ALL_TIME,)
        pruned_log = self.log.filter(
            any_of([cells.period_pushdown_filter(*span) for span in spans])
        )
        return logs.minute_buckets(pruned_log, wanted).filter(
            in_any_span(spans, "minute_ts")
        )

    def days(self) -> list[Span]:
        return sorted(
            Span.of_micros(start, last)
            for start, last in logs.written_days(self.log).collect()
        )

    def latest_minute(self) -> datetime | None:
        """Return the latest minute with a bucket, widening the lookback if the last written minute has none (rare)."""
        lookbacks = 0, clock.MINUTES_PER_HOUR, clock.DAY // clock.MINUTE
        return _latest_minute(
            self,
            (
                Span.ending(day.last, lookback)
                for day in self.days()[::-1]
                for lookback in lookbacks
            ),
        )


class ForecastStore(KeyedTable):
    """Typed forecasts, keyed by minute and target."""

    schema = "target_id string, forecast_ts timestamp, n_missing int, model_id bigint, prediction int, free_flowing boolean"
    key = forecasts.KEY
    time = "forecast_ts"


class CellStore(KeyedTable):
    """Key-value store cells, stored as strings."""

    schema = "store_key string, store_field string, store_value string"
    key = logs.CELL_KEY


def read_buckets_for_hours(source: MinuteSource, wanted: DataFrame) -> DataFrame:
    """Read buckets for the ``(monitor_id, hour_start)`` pairs in ``wanted``, scanning only the matching days."""
    wanted = staged(wanted.select("monitor_id", "hour_start").distinct())
    hour_spans = [
        span.shifted(0, clock.MINUTES_PER_HOUR - 1)
        for span in get_covering_spans(wanted, "hour_start")
    ]
    return (
        source.buckets(*hour_spans, wanted=wanted)
        if hour_spans
        else source.buckets().limit(0)
    )


def _latest_minute(
    source: MinuteSource, candidate_spans: Iterable[Span]
) -> datetime | None:
    """Return the latest bucket minute in the first non-empty candidate span, or ``None`` if all are empty."""
    spans = (
        get_time_span(source.buckets(candidate), "minute_ts")
        for candidate in candidate_spans
    )
    return next((span.last for span in spans if span), None)
