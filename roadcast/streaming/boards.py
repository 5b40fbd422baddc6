"""Streaming views of monitor speeds, monitor status and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions import clock, speeds
from roadcast.operators import buckets, feed
from roadcast.operators.buckets import TOTAL_COLUMNS
from roadcast.operators.messages import decode
from roadcast.operators.spans import ALL_TIME, Span
from roadcast.recipe import STANDARD, Recipe
from roadcast.sources.stores import MinuteStore
from roadcast.sources.tables import KeyedTable
from roadcast.streaming.schedule import Schedule
from roadcast.streaming.totals import start_running_totals


class SlidingSpeeds(KeyedTable):
    """Per-monitor totals over sliding windows with a one-minute slide interval."""

    schema = "monitor_id string, window_end timestamp, speed_sum bigint, vehicle_count bigint"
    key = ["monitor_id", "window_end"]
    time = "window_end"

    def speeds(self, span: Span = ALL_TIME, recipe: Recipe = STANDARD) -> DataFrame:
        """Return each window with its ``mean_speed`` and a ``free_flowing`` flag."""
        mean_speeds = self.read(span).select(
            *self.key, "vehicle_count", speeds.mean_speed().alias("mean_speed")
        )
        return mean_speeds.withColumn(
            "free_flowing", ~speeds.is_congested(col("mean_speed"), recipe)
        )


class FeedHealth(KeyedTable):
    """Counts of messages and data quality issues per roadside unit and period."""

    schema = (
        "producer_id bigint, period_start timestamp, "
        "n_messages bigint, n_invalid bigint, n_late bigint, n_ahead bigint, n_untimed bigint"
    )
    key = ["producer_id", "period_start"]
    time = "period_start"


class ObservedMinutes(MinuteStore):
    """Minute buckets with the arrival time of their latest reading."""

    schema = f"{MinuteStore.schema}, last_seen timestamp"


class LatestMinutes(KeyedTable):
    """Each monitor's latest minute bucket. Totals only increase, so the highest is the latest regardless of write order."""

    schema = (
        "monitor_id string, last_seen timestamp, vehicle_count bigint, speed_sum bigint"
    )
    key = ["monitor_id"]
    newest_by = ["last_seen", "vehicle_count"]


class StatusBoard:
    """Storage for the latest minute bucket per monitor and for the underlying minute buckets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.minutes = ObservedMinutes(spark, f"{path}/minutes")
        self.latest = LatestMinutes(spark, f"{path}/latest")

    def update(self, changed_buckets: DataFrame) -> None:
        """Upsert the latest bucket for each monitor in ``changed_buckets``, leaving other monitors unchanged."""
        self.latest.upsert(self.latest.newest(changed_buckets))

    def status(
        self, silent_after_minutes: int = 3, recipe: Recipe = STANDARD
    ) -> DataFrame:
        """Return each monitor's latest speed, flagged ``silent`` if it lags the newest reading by more than the threshold.

        The flag is computed at read time because a silent monitor receives no updates that could set it.
        """
        latest_buckets = self.latest.read()
        max_last_seen = latest_buckets.agg(F.max("last_seen")).scalar()
        return latest_buckets.select(
            "monitor_id",
            "last_seen",
            "vehicle_count",
            speeds.mean_speed().alias("mean_speed"),
            speeds.speed_class(speeds.mean_speed(), recipe).alias("speed_class"),
            (
                col("last_seen") + expr(f"INTERVAL {silent_after_minutes} MINUTES")
                < max_last_seen
            ).alias("silent"),
        )


def start_sliding_speeds(
    messages: DataFrame,
    table: SlidingSpeeds,
    schedule: Schedule,
    window_minutes: int = 3,
) -> list[StreamingQuery]:
    """Start aggregating per-monitor totals over sliding windows of ``window_minutes``."""
    vehicle_buckets = buckets.to_single_vehicle_buckets(decode(messages), "arrived_at")
    windowed_df = vehicle_buckets.withColumn(
        "window_end",
        window("arrived_at", f"{window_minutes} minutes", "1 minute")["end"],
    )
    return [
        start_running_totals(windowed_df, buckets.sums(*TOTAL_COLUMNS), table, schedule)
    ]


def start_feed_health(
    messages: DataFrame, table: FeedHealth, schedule: Schedule, period_minutes: int = 5
) -> list[StreamingQuery]:
    """Start counting invalid, late and incorrectly timestamped messages per roadside unit and period."""
    period_start = clock.period_start("arrived_at", period_minutes * clock.MINUTE)
    health_flags = feed.health_marks(messages).withColumn("period_start", period_start)
    return [
        start_running_totals(
            health_flags, buckets.sums(*feed.HEALTH_COUNTS), table, schedule
        )
    ]


def start_status_board(
    messages: DataFrame, board: StatusBoard, schedule: Schedule
) -> list[StreamingQuery]:
    """Start updating the status board with each monitor's latest minute bucket."""
    vehicle_buckets = buckets.to_single_vehicle_buckets(
        decode(messages), "arrived_at"
    ).withColumnRenamed("arrived_at", "last_seen")
    aggs = [*buckets.sums(*TOTAL_COLUMNS), F.max("last_seen").alias("last_seen")]
    return [
        start_running_totals(
            vehicle_buckets,
            aggs,
            board.minutes,
            schedule,
            then=lambda changed_buckets, _spans: board.update(changed_buckets),
        )
    ]
