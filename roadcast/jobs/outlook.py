"""Outlook job: forecast a full day from the same weekday in previous weeks."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from roadcast.functions import clock
from roadcast.operators import seasons
from roadcast.recipe import STANDARD, Recipe
from roadcast.sources.stores import MinuteSource
from roadcast.sources.tables import SnapshotTable

DAYS_PER_WEEK = 7


def write_outlook(
    source: MinuteSource,
    output_dir: str,
    day: date | None = None,
    recipe: Recipe = STANDARD,
) -> DataFrame:
    """Write and return the forecast for a UTC day, defaulting to the day after the latest data.

    Reads only earlier dates with the same weekday. Each day is a separate ``SnapshotTable`` under ``output_dir``.
    """
    if day:
        epoch_day = (day - clock.EPOCH.date()).days
    else:
        epoch_day = ((source.latest_minute() or clock.EPOCH) - clock.EPOCH).days + 1
    age_by_span = {
        span: epoch_day - (span.first - clock.EPOCH).days for span in source.days()
    }
    same_weekday_spans = [
        span
        for span, age in age_by_span.items()
        if age > 0 and age % DAYS_PER_WEEK == 0
    ]
    buckets = (
        source.buckets(*same_weekday_spans)
        if same_weekday_spans
        else source.buckets().limit(0)
    )
    table = SnapshotTable(
        buckets.sparkSession, f"{output_dir}/day={np.datetime64(epoch_day, 'D')}"
    )
    return table.replace(
        seasons.compute_seasonal_baseline(buckets, epoch_day * clock.DAY, recipe)
    )
