"""Streaming jobs that populate the minute store and the reading archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions import clock
from roadcast.operators import buckets, feed, logs
from roadcast.operators.messages import decode, validate_messages, rejected
from roadcast.operators.spans import get_covering_spans
from roadcast.sources.commits import BatchId, CommitLog
from roadcast.sources.inputs import WRITE_LOG_SCHEMA
from roadcast.sources.stores import MinuteStore
from roadcast.sources.tables import Table
from roadcast.streaming.schedule import Schedule, cached, await_queries
from roadcast.streaming.totals import BatchCallback, start_running_totals


class RejectedMessages(Table):
    """Quarantine table for messages that cannot be decoded into a valid reading."""

    schema = "message_id bigint, producer_id bigint, arrived_at timestamp, payload string, reason string"
    time = "arrived_at"
    partition_seconds = clock.DAY


class MistimedReadings(RejectedMessages):
    """Readings whose clock skew (send time versus arrival time) exceeds the tolerance."""

    schema = (
        "message_id bigint, producer_id bigint, sent_at timestamp, arrived_at timestamp, "
        "monitor_id string, speed int, timing string"
    )


class LateReadings(RejectedMessages):
    """Readings that arrived after their minute bucket was finalized."""

    schema = "message_id bigint, producer_id bigint, arrived_at timestamp, monitor_id string, speed int"


class MisaddressedWrites(Table):
    """Key-value writes whose key does not identify a monitor and minute."""

    schema = f"{WRITE_LOG_SCHEMA}, reason string"


class ReadingArchive(Table):
    """Deduplicated archive of all decoded readings."""

    schema = "message_id bigint, arrival_day date, arrived_at timestamp, sent_at timestamp, monitor_id string, speed int"
    time = "arrived_at"


class MinuteReplica(MinuteStore):
    """Typed replica of a key-value minute store. Invalid and empty writes are kept as tombstones for older writes."""

    schema = f"{MinuteStore.schema}, write_id bigint"
    newest_by = ["write_id"]


class DailyReplica(MinuteReplica):
    """Replica partitioned and compacted by day, for logs that span weeks."""

    partition_seconds = clock.DAY

    def inventory(self) -> DataFrame:
        """Return the stored record count and the totals of the non-empty buckets for each day."""
        is_bucket = col("vehicle_count") > 0
        return (
            self.writes()
            .groupBy(clock.utc_date("minute_ts").alias("day"))
            .agg(
                count("*").alias("n_stored"),
                count_if(is_bucket).alias("n_buckets"),
                count_distinct(when(is_bucket, col("monitor_id"))).alias("n_monitors"),
                *(
                    F.sum(when(is_bucket, col(column)).otherwise(0)).alias(column)
                    for column in buckets.TOTAL_COLUMNS
                ),
            )
        )


def start_bucket_aggregation(
    readings: DataFrame,
    store: MinuteStore,
    schedule: Schedule,
    time: str = "arrived_at",
    then: BatchCallback | None = None,
    aside: Table | None = None,
) -> StreamingQuery:
    """Aggregate a stream of readings into the store's minute buckets; see ``start_running_totals``."""
    vehicle_buckets = buckets.to_single_vehicle_buckets(readings, time)
    return start_running_totals(
        vehicle_buckets,
        buckets.sums(*buckets.TOTAL_COLUMNS),
        store,
        schedule,
        then,
        aside,
    )


def start_ingest(
    messages: DataFrame, store: MinuteStore, quarantine_path: str, schedule: Schedule
) -> list[StreamingQuery]:
    """Aggregate valid messages by arrival minute and append invalid ones to ``RejectedMessages``."""
    return [
        start_bucket_aggregation(
            validate_messages(messages),
            store,
            schedule,
            aside=RejectedMessages(store.spark, quarantine_path),
        )
    ]


def start_ingest_by_sender_time(
    messages: DataFrame,
    store: MinuteStore,
    mistimed_path: str,
    schedule: Schedule,
    tolerance_seconds: int = feed.CLOCK_TOLERANCE_SECONDS,
) -> list[StreamingQuery]:
    """Aggregate readings by the minute they were sent, excluding those whose clock skew exceeds the tolerance.

    Excluded readings go to the table at ``mistimed_path``. Each reading is validated against its own arrival time, so
    a skewed clock cannot affect other readings.
    """
    timing_columns = {
        "timing": feed.timing(tolerance_seconds),
        "passed_at": coalesce("sent_at", "arrived_at"),
    }
    readings = decode(messages).withColumns(timing_columns)
    validated = readings.withColumn("valid", col("timing") == "on_time")
    return [
        start_bucket_aggregation(
            validated,
            store,
            schedule,
            time="passed_at",
            aside=MistimedReadings(store.spark, mistimed_path),
        )
    ]


def start_archive(
    messages: DataFrame,
    archive: ReadingArchive,
    quarantine_path: str,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Append readings to the archive, deduplicating against those already stored.

    Duplicates share an arrival time, so the anti-join only scans the archive rows in the batch's time spans. This
    detects arbitrarily late duplicates without any streaming state.
    """
    quarantine = RejectedMessages(archive.spark, quarantine_path)

    def append_new_readings(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            if spans := get_covering_spans(batch_df, "arrived_at"):
                quarantine.append(rejected(batch_df), batch_id)
                readings = (
                    decode(batch_df)
                    .withColumn("arrival_day", clock.utc_date("arrived_at"))
                    .distinct()
                )
                archive.append(
                    readings.join(archive.writes(*spans), "message_id", "left_anti"),
                    batch_id,
                )

    return [schedule.for_each_batch("archive", messages, append_new_readings)]


def start_replica(
    write_log: DataFrame,
    replica: MinuteReplica,
    schedule: Schedule,
    quarantine: MisaddressedWrites | None = None,
) -> list[StreamingQuery]:
    """Upsert a stream of key-value writes into a replica. The highest ``write_id`` wins, regardless of batch order."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            if quarantine:
                quarantine.append(logs.find_invalid_address_writes(batch_df), batch_id)
            replica.upsert(
                logs.parse_minute_writes(batch_df)
                .groupBy(*buckets.KEY)
                .agg(*logs.last_write(*buckets.TOTAL_COLUMNS)),
                batch_id,
            )

    return [schedule.for_each_batch("replica", write_log, upsert_batch)]


def run_replica(
    write_log: DataFrame,
    replica: DailyReplica,
    quarantine: MisaddressedWrites,
    schedule: Schedule,
) -> None:
    """Run replication, compacting each day in place once writes move past it, and all days when a catch-up ends."""
    await_queries(start_replica(write_log, replica, schedule, quarantine))
    replica.compact()


def start_bucket_finalization(
    messages: DataFrame,
    finalized_store: MinuteStore,
    late_table: LateReadings,
    schedule: Schedule,
    watermark_minutes: int = 2,
) -> list[StreamingQuery]:
    """Write each bucket once, when the latest reading is ``watermark_minutes`` past the end of its minute.

    Intended for consumers that cannot handle the updates emitted by ``start_ingest``. Readings for a finalized minute
    are appended to ``late_table`` instead of being counted, so every reading is in a finalized bucket, an open window,
    or that table.
    """
    vehicle_buckets = buckets.to_single_vehicle_buckets(decode(messages), "arrived_at")
    # Spark does not expose the late rows it drops: those behind the previous batch's watermark, which is derived from
    # the maximum event time seen before that batch. Record both values for each batch, in epoch seconds.
    watermark_log = CommitLog(
        finalized_store.spark, f"{schedule.checkpoint}/closing-marks"
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous_state = watermark_log.note(batch_id.number) or {
            "newest": 0,
            "watermark": 0,
        }
        with cached(batch_df):
            finalized_store.upsert(batch_df.filter("arrived_at IS NULL"), batch_id)
            readings = batch_df.filter("arrived_at IS NOT NULL")
            is_late = (
                unix_seconds("minute_ts") + clock.MINUTE <= previous_state["watermark"]
            )
            max_event_time, any_late = readings.agg(
                unix_seconds(F.max("arrived_at")), bool_or(is_late)
            ).first()
            if any_late:
                late_table.append(readings.filter(is_late), batch_id)
        if watermark_log.latest()[0] == batch_id.number:
            watermark = max(
                previous_state["newest"] - watermark_minutes * clock.MINUTE,
                previous_state["watermark"],
            )
            watermark_log.commit(
                batch_id.number + 1,
                {
                    "newest": max(max_event_time or 0, previous_state["newest"]),
                    "watermark": watermark,
                },
            )

    buckets_and_readings = _aggregate_finalized_buckets(
        vehicle_buckets, watermark_minutes
    ).unionByName(vehicle_buckets, allowMissingColumns=True)
    return [schedule.for_each_batch("closing", buckets_and_readings, write_batch)]


def _aggregate_finalized_buckets(
    vehicle_buckets: DataFrame, watermark_minutes: int
) -> DataFrame:
    watermarked = vehicle_buckets.withWatermark(
        "arrived_at", f"{watermark_minutes} minutes"
    )
    windows = watermarked.groupBy("monitor_id", window("arrived_at", "1 minute")).agg(
        *buckets.sums(*buckets.TOTAL_COLUMNS)
    )
    return windows.select(
        "monitor_id", col("window.start").alias("minute_ts"), *buckets.TOTAL_COLUMNS
    )
