"""Daily seasonality: compare the same time of day across dates. Each group has at most one row per date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadcast.functions import clock, speeds
from roadcast.recipe import STANDARD, Recipe


def compute_seasonal_baseline(
    buckets: DataFrame, day_start: int, recipe: Recipe = STANDARD
) -> DataFrame:
    """Forecast each monitor and minute of the day starting at ``day_start`` (epoch seconds) from time-of-day means."""
    forecast_ts = timestamp_seconds(day_start + _second_of_day()).alias("forecast_ts")
    baseline = buckets.groupBy("monitor_id", forecast_ts).agg(
        count("*").alias("n_days"),
        avg(speeds.is_congested(col("mean_speed"), recipe).cast("int")).alias(
            "congested_share"
        ),
        speeds.mean_speed(F.sum("speed_sum"), F.sum("vehicle_count")).alias(
            "expected_speed"
        ),
    )
    predictions = baseline.withColumn(
        "prediction", speeds.speed_class(col("expected_speed"), recipe)
    )
    return predictions.withColumn(
        "free_flowing", speeds.is_free_flowing(col("prediction"), recipe)
    )


def classify_congestion(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Assign each congested bucket a ``kind`` based on the median speed at the same time on all other dates.

    Observations are sorted by speed once and each leave-one-out median is looked up by index, avoiding a self-join.
    """
    sorted_observations = sort_array(
        collect_list(struct("mean_speed", "minute_ts"))
    ).alias("dates")
    congested = F.filter(
        "dates",
        lambda observation: speeds.is_congested(observation["mean_speed"], recipe),
    )
    time_slots = (
        buckets.groupBy("monitor_id", _second_of_day())
        .agg(sorted_observations)
        .withColumn("congested", congested)
    )
    n_other_days = size("dates") - 1

    def get_other_speed(index: Column) -> Column:
        return get(
            "dates", (index + (index >= col("own_place")).cast("int")).cast("int")
        )["mean_speed"]

    median_speed = when(
        n_other_days > 0,
        (
            get_other_speed(floor((n_other_days - 1) / 2))
            + get_other_speed(floor(n_other_days / 2))
        )
        / 2,
    )
    is_recurring = speeds.is_congested(F.round(median_speed, 9), recipe)
    return time_slots.select(
        "*", posexplode("congested").alias("own_place", "own")
    ).select(
        "monitor_id",
        "own.minute_ts",
        "own.mean_speed",
        n_other_days.cast("bigint").alias("n_other_days"),
        (size("congested") - 1).cast("bigint").alias("n_congested_days"),
        median_speed.alias("usual_speed"),
        when(n_other_days == 0, "unknown")
        .when(is_recurring, "recurring")
        .otherwise("incident")
        .alias("kind"),
    )


def _second_of_day() -> Column:
    return pmod(unix_seconds("minute_ts"), lit(clock.DAY))
