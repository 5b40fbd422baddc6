"""Minute buckets: the speed sum and vehicle count per monitor and UTC minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadcast.functions import cells, clock, speeds
from roadcast.recipe import STANDARD, Recipe

KEY = ["monitor_id", "minute_ts"]
TOTAL_COLUMNS = ["speed_sum", "vehicle_count"]


def filter_monitors(df: DataFrame, wanted: DataFrame | None) -> DataFrame:
    """Filter to the monitors in ``wanted``, also matching on ``hour_start`` if present. ``None`` keeps all rows."""
    if wanted is None:
        return df
    with_hour = df.withColumn("hour_start", clock.period_start("minute_ts", clock.HOUR))
    return with_hour.join(wanted, wanted.columns, "left_semi").select(*df.columns)


def to_single_vehicle_buckets(readings: DataFrame, time: str) -> DataFrame:
    """Convert each reading to a single-vehicle bucket, ready for aggregation."""
    return readings.withColumns(
        {
            "minute_ts": clock.period_start(time, clock.MINUTE),
            "speed_sum": col("speed").cast("bigint"),
            "vehicle_count": lit(1).cast("bigint"),
        }
    )


def sums(*columns: str) -> list[Column]:
    """Return sum expressions aliased to their input column names, so they can also merge partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def from_readings(readings: DataFrame, time: str) -> DataFrame:
    """Aggregate readings by monitor and minute of ``time``. Duplicates are counted; null timestamps are dropped."""
    timestamped_readings = readings.filter(col(time).isNotNull())
    return (
        to_single_vehicle_buckets(timestamped_readings, time)
        .groupBy(*KEY)
        .agg(*sums(*TOTAL_COLUMNS))
    )


def with_mean_speed(buckets: DataFrame) -> DataFrame:
    """Drop buckets with no vehicles and add ``mean_speed``."""
    return buckets.filter(col("vehicle_count") > 0).select(
        *KEY, *TOTAL_COLUMNS, speeds.mean_speed().alias("mean_speed")
    )


def classify(buckets: DataFrame, recipe: Recipe = STANDARD) -> DataFrame:
    """Add each bucket's ``speed_class`` and ``free_flowing`` flag."""
    classified = buckets.withColumn(
        "speed_class", speeds.speed_class(col("mean_speed"), recipe)
    )
    return classified.withColumn(
        "free_flowing", speeds.is_free_flowing(col("speed_class"), recipe)
    )


def as_cells(buckets: DataFrame) -> DataFrame:
    """Encode buckets as key-value cells."""
    return buckets.select(
        *cells.encode_minute_address(*KEY), cells.encode_minute_value(*TOTAL_COLUMNS)
    )
