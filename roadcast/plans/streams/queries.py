"""Each query replays all available input through a streaming job and returns the job's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadcast.jobs.publish import RejectedUploads, start_publishing
from roadcast.operators import models
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.topic import FolderTopic
from roadcast.streaming import alerts, boards, ingest, serving
from roadcast.streaming.schedule import Schedule, await_queries
from roadcast.streaming.service import ForecastService


def _prepare_run(spark: SparkSession, data_dir: str) -> tuple[Inputs, str, Schedule]:
    out = new_output_path(spark, "stream")
    return Inputs(spark, data_dir), out, Schedule(f"{out}/checkpoint", catch_up=True)


def stream_publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings to the topic as they are uploaded, each with a unique message ID."""
    data, out, schedule = _prepare_run(spark, data_dir)
    topic = FolderTopic(spark, f"{out}/topic")
    rejects = RejectedUploads(spark, f"{out}/rejects")
    await_queries(
        [start_publishing(data.stream("vehicle_readings"), topic, rejects, schedule)]
    )
    return topic.read().select("message_id", "sent_at", "payload")


def ingest_minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return speed sums and counts per monitor and arrival minute as key-value cells."""
    data, out, schedule = _prepare_run(spark, data_dir)
    store = MinuteStore(spark, f"{out}/minutes")
    await_queries(
        ingest.start_ingest(
            data.stream("traffic_messages"), store, f"{out}/quarantine", schedule
        )
    )
    return store.cells()


def stream_event_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest by event time (the sender's timestamp), so a late message counts in the minute its vehicle passed."""
    data, out, schedule = _prepare_run(spark, data_dir)
    store = MinuteStore(spark, f"{out}/minutes")
    await_queries(
        ingest.start_ingest_by_sender_time(
            data.stream("traffic_messages"), store, f"{out}/mistimed", schedule
        )
    )
    return store.read()


def stream_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every reading exactly once, since the topic has short retention and can deliver duplicates."""
    data, out, schedule = _prepare_run(spark, data_dir)
    archive = ingest.ReadingArchive(spark, f"{out}/archive")
    await_queries(
        ingest.start_archive(
            data.stream("traffic_messages"), archive, f"{out}/quarantine", schedule
        )
    )
    return archive.read()


def stream_store_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the key-value store to a typed bucket table by applying writes as they arrive."""
    data, out, schedule = _prepare_run(spark, data_dir)
    replica = ingest.MinuteReplica(spark, f"{out}/replica")
    await_queries(ingest.start_replica(data.stream("minute_store"), replica, schedule))
    return replica.read().filter(col("vehicle_count") > 0)


def stream_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weeks of writes into a store that compacts daily partitions in place, and return per-day counts."""
    data, out, schedule = _prepare_run(spark, data_dir)
    store = ingest.DailyReplica(spark, f"{out}/store")
    quarantine = ingest.MisaddressedWrites(spark, f"{out}/quarantine")
    ingest.run_replica(data.stream("minute_history"), store, quarantine, schedule)
    return store.inventory()


def stream_sliding_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's live mean speed over a three-minute window that slides every minute."""
    data, out, schedule = _prepare_run(spark, data_dir)
    windows = boards.SlidingSpeeds(spark, f"{out}/windows")
    await_queries(
        boards.start_sliding_speeds(data.stream("traffic_messages"), windows, schedule)
    )
    return windows.speeds()


def stream_monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each monitor's latest speed class and whether it has stopped reporting."""
    data, out, schedule = _prepare_run(spark, data_dir)
    board = boards.StatusBoard(spark, f"{out}/board")
    await_queries(
        boards.start_status_board(data.stream("traffic_messages"), board, schedule)
    )
    return board.status()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and incorrectly timestamped messages per roadside unit and five-minute window."""
    data, out, schedule = _prepare_run(spark, data_dir)
    health = boards.FeedHealth(spark, f"{out}/health")
    await_queries(
        boards.start_feed_health(data.stream("traffic_messages"), health, schedule)
    )
    return health.read()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a monitor becomes congested and another when the congestion clears."""
    data, out, schedule = _prepare_run(spark, data_dir)
    minutes = MinuteStore(spark, f"{out}/minutes")
    alert_store = alerts.Alerts(spark, f"{out}/alerts")
    await_queries(
        alerts.start_alerts(
            data.stream("traffic_messages"), minutes, alert_store, schedule
        )
    )
    return alert_store.standing()


def stream_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the upcoming minutes for all served targets directly from the message stream."""
    data, out, schedule = _prepare_run(spark, data_dir)
    minutes = MinuteStore(spark, f"{out}/minutes")
    store = ForecastStore(spark, f"{out}/forecasts")
    messages = data.stream("traffic_messages")
    relations = data.relations
    await_queries(
        serving.start_live_forecasts(
            messages, relations, lambda: data.current_models, minutes, store, schedule
        )
    )
    return store.read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each incoming forecast request exactly once."""
    data, out, schedule = _prepare_run(spark, data_dir)
    responses = serving.ForecastResponses(spark, f"{out}/answers")
    requests = data.stream("forecast_requests")
    minutes = data.minutes
    relations = data.relations
    await_queries(
        serving.start_request_serving(
            requests,
            minutes,
            relations,
            lambda: data.current_models,
            responses,
            schedule,
        )
    )
    return responses.read()


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join issued forecasts to the speeds observed later, to monitor forecast quality in real time."""
    data, out, schedule = _prepare_run(spark, data_dir)
    join_state = serving.ForecastsAndSpeeds(spark, f"{out}/heard")
    outcomes = serving.ForecastOutcomes(spark, f"{out}/outcomes")
    forecast_log = data.stream("forecast_store")
    messages = data.stream("traffic_messages")
    await_queries(
        serving.start_outcomes(forecast_log, messages, join_state, outcomes, schedule)
    )
    return outcomes.standing()


def stream_continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, hourly retraining and forecasting as one service, and return forecasts with their model versions."""
    data = Inputs(spark, data_dir)
    service = ForecastService(new_output_path(spark, "service"), data.relations)
    service.catch_up(data.stream("traffic_messages"))
    forecasts = service.forecasts.read().join(
        service.registry.models.read(), models.KEY
    )
    return forecasts.select(
        "target_id",
        "forecast_ts",
        "version",
        "accuracy",
        "n_missing",
        "prediction",
        "free_flowing",
    )
