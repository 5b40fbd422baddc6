"""Periods of time, by which jobs tell a store what to read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from roadcast.functions import clock

MAX_SPANS = 64
_MICROS_PER_SECOND = 10**6
_EARLIEST, _LATEST = (
    clock.to_epoch_micros(end.replace(tzinfo=timezone.utc))
    for end in (datetime.min, datetime.max)
)


class Span(NamedTuple):
    """A period with both ends included; ``None`` leaves an end open."""

    first: datetime | None = None
    last: datetime | None = None

    @classmethod
    def of_micros(cls, first: int | None, last: int | None) -> Span:
        """From epoch microseconds. Where they lie outside the years 1 to 9999, the span is widened to cover them."""

        def moment(micros: int) -> datetime:
            return clock.EPOCH + timedelta(
                microseconds=min(max(micros, _EARLIEST), _LATEST)
            )

        is_open = (first is None or first < _EARLIEST), (last is None or last > _LATEST)
        return cls(
            None if is_open[0] else moment(first), None if is_open[1] else moment(last)
        )

    @classmethod
    def of_period(cls, start: int, seconds: int) -> Span:
        """So many seconds from an epoch second on."""
        return cls.of_micros(
            start * _MICROS_PER_SECOND, (start + seconds) * _MICROS_PER_SECOND - 1
        )

    @classmethod
    def ending(cls, last: datetime | None, minutes: int) -> Span:
        """From so many minutes before ``last`` through ``last``."""
        return cls(last, last).shifted(-minutes, 0)

    def shifted(self, first_by: int, last_by: int) -> Span:
        """Move each end by a number of minutes."""
        moves = zip(self, (first_by, last_by))
        return Span.of_micros(
            *(
                end
                and clock.to_epoch_micros(end)
                + minutes * clock.MINUTE * _MICROS_PER_SECOND
                for end, minutes in moves
            )
        )

    def meets(self, other: Span) -> bool:
        ends = (self.first, other.last), (other.first, self.last)
        return all(
            clock.to_epoch_micros(first) <= clock.to_epoch_micros(last)
            for first, last in ends
            if first and last
        )

    def holds(self, time: str) -> Column:
        """Whether a timestamp column lies in the period."""
        not_before = (
            col(time) >= clock.timestamp_literal(self.first)
            if self.first
            else lit(True)
        )
        not_after = (
            col(time) <= clock.timestamp_literal(self.last) if self.last else lit(True)
        )
        return not_before & not_after


ALL_TIME = Span()


def get_time_span(rows: DataFrame, time: str) -> Span | None:
    """The earliest and latest value of a timestamp column, or ``None`` without rows. Runs a job."""
    ends = rows.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
    return None if ends[0] is None else Span.of_micros(*ends)


def get_covering_spans(rows: DataFrame, time: Column | str) -> list[Span]:
    """Spans, in order, that hold all values of a timestamp and skip the days without any. Runs a job.

    One row per day of the calendar is collected. Beyond ``MAX_SPANS``, only the longest gaps are skipped.
    """
    micros = unix_micros(time)
    days = rows.groupBy(clock.period_number(time, clock.DAY)).agg(
        F.min(micros), F.max(micros)
    )
    ends = sorted(
        (first, last) for day, first, last in days.collect() if day is not None
    )
    by_gap = sorted(range(1, len(ends)), key=lambda at: ends[at - 1][1] - ends[at][0])
    cuts = sorted({0, *by_gap[: MAX_SPANS - 1], len(ends)})
    return [
        Span.of_micros(ends[begin][0], ends[end - 1][1])
        for begin, end in pairwise(cuts)
    ]


def in_any_span(spans: Sequence[Span], time: str) -> Column:
    return any_of([span.holds(time) for span in spans])


def any_of(conditions: Sequence[Column]) -> Column:
    """A balanced "or", which stays shallow however many conditions there are."""
    half = len(conditions) // 2
    return (
        any_of(conditions[:half]) | any_of(conditions[half:]) if half else conditions[0]
    )
