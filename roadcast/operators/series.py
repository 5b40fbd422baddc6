"""Time-series operations on sparse minute buckets.

Windows are partitioned by monitor and day, so no task has to sort a monitor's entire history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from roadcast.functions import clock
from roadcast.runtime import repartition_by_input_size

MINUTES_PER_DAY = clock.DAY // clock.MINUTE


def add_offset_speeds(buckets: DataFrame, **offsets: int) -> DataFrame:
    """Add a column per keyword with the monitor's mean speed that many minutes later (or earlier if negative).

    Offsets are time-based, not row-based, so a missing minute yields null. Buckets near midnight are replicated into
    the adjacent day's partition.
    """

    def get_day_at_offset(minutes: int) -> Column:
        return floor((col("minute") + minutes) / MINUTES_PER_DAY)

    partition_days = sequence(
        get_day_at_offset(-max(0, *offsets.values())),
        get_day_at_offset(-min(0, *offsets.values())),
    )
    time_window = Window.partitionBy("monitor_id", "day").orderBy("minute")
    return (
        buckets.withColumn("minute", clock.period_number("minute_ts", clock.MINUTE))
        .withColumn("day", explode(partition_days))
        .withColumns(
            {
                name: F.max("mean_speed").over(time_window.rangeBetween(k, k))
                for name, k in offsets.items()
            }
        )
        .filter(col("day") == get_day_at_offset(0))
        .drop("minute", "day")
    )


def find_state_runs(
    buckets: DataFrame,
    state: Column,
    agg_exprs: Sequence[Column] = (),
    across_gaps: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Find each monitor's maximal runs of consecutive buckets with the same ``state`` (gaps and islands).

    Runs are first computed within each day. Only each day's first and last runs are then placed in a shared partition
    to be merged across midnight.

    Args:
        agg_exprs: Aggregations over a run. They are applied twice, so they must keep their input column names.
        across_gaps: Whether a run continues across minutes with no bucket.
        keep: Predicate selecting the runs to return. Other runs are dropped as soon as they are known to be complete.

    Returns:
        ``monitor_id``, ``state``, ``first_minute``, ``last_minute``, ``n_buckets``, the aggregates and ``next_minute``:
        the timestamp of the monitor's first bucket after the run, or null if there is none.
    """
    single_bucket_runs = buckets.withColumns(
        {
            "state": state,
            "first_minute": col("minute_ts"),
            "last_minute": col("minute_ts"),
            "next_minute": clock.timestamp_literal(None),
            "n_buckets": lit(1),
        }
    )
    day = clock.period_number("first_minute", clock.DAY)
    daily_runs = _merge_adjacent_runs(
        single_bucket_runs.withColumn("part", day), agg_exprs, across_gaps
    )
    is_interior_run = ~col("opens_part") & col("next_minute").isNotNull()
    keep = lit(True) if keep is None else keep
    candidate_runs = daily_runs.filter(keep | ~is_interior_run).withColumn(
        "part", when(is_interior_run, day)
    )
    return (
        _merge_adjacent_runs(candidate_runs, agg_exprs, across_gaps)
        .filter(keep)
        .drop("opens_part")
    )


def _merge_adjacent_runs(
    runs: DataFrame, agg_exprs: Sequence[Column], across_gaps: bool
) -> DataFrame:
    """Merge adjacent same-state runs per monitor and ``part``. A run with ``next_minute`` set has already ended."""
    time_window = Window.partitionBy("monitor_id", "part").orderBy("first_minute")

    def get_previous(column: str) -> Column:
        return lag(column).over(time_window)

    continues_run = (get_previous("state") == col("state")) & get_previous(
        "next_minute"
    ).isNull()
    if not across_gaps:
        continues_run &= (
            clock.minutes_between(get_previous("last_minute"), "first_minute") == 1
        )
    flagged_runs = repartition_by_input_size(runs, "monitor_id", "part").withColumns(
        {
            "starts_run": ~coalesce(continues_run, lit(False)),
            "opens_part": get_previous("last_minute").isNull(),
            "next_minute": coalesce(
                "next_minute", lead("first_minute").over(time_window)
            ),
        }
    )
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_runs.withColumn("run", count_if("starts_run").over(cumulative_window))
        .groupBy("monitor_id", "part", "run", "state")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.max("last_minute").alias("last_minute"),
            max_by("next_minute", "last_minute").alias("next_minute"),
            bool_or("opens_part").alias("opens_part"),
            F.sum("n_buckets").alias("n_buckets"),
            *agg_exprs,
        )
        .drop("part", "run")
    )
