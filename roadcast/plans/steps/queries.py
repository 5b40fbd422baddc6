"""Individual publishing, ingestion, training and forecasting steps, in pipeline order.

Use these to inspect and time each step on the full input when a job is slow or its output looks wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from roadcast.functions import cells, clock, scoring, speeds, wire
from roadcast.jobs import forecast, maintain, train
from roadcast.operators import (
    buckets,
    fitting,
    forecasts,
    logs,
    messages,
    models,
    relations,
    series,
)
from roadcast.operators.spans import Span
from roadcast.recipe import STANDARD
from roadcast.runtime import checkpointed, new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable
from roadcast.sources.topic import FolderTopic
from roadcast.streaming import ingest
from roadcast.streaming.schedule import Schedule, await_queries

# Publishing


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's monitor ID and speed in the zero-padded wire format."""
    uploads = messages.accepted_uploads(
        Inputs(spark, data_dir).table("vehicle_readings")
    )
    return uploads.select(
        "reading_id",
        "monitor_id",
        wire.zero_pad(col("speed"), wire.SPEED_DIGITS).alias("speed"),
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the uploaded readings as JSON messages without publishing them."""
    return messages.encode(Inputs(spark, data_dir).table("vehicle_readings"))


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded readings to a topic, then read them back and decode them."""
    topic = FolderTopic(spark, new_output_path(spark, "topic"))
    topic.publish(json_encode(spark, data_dir))
    return messages.decode(topic.read()).select("sent_at", "monitor_id", "speed")


# Ingestion


def _subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(spark, Inputs(spark, data_dir).path("traffic_messages")).stream()


def _run_to_completion(stream: DataFrame) -> DataFrame:
    """Run a stream until all available input is processed and return its output."""
    out = new_output_path(stream.sparkSession, "stream")
    await_queries(
        [
            Schedule(f"{out}/checkpoint", catch_up=True).append(
                "rows", stream, f"{out}/rows"
            )
        ]
    )
    return stream.sparkSession.read.schema(stream.schema.toDDL()).parquet(f"{out}/rows")


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and return every record received."""
    return _run_to_completion(_subscribe(spark, data_dir))


def stream_arrival_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed message's arrival time and minute, used because the payload has no timestamp."""
    minute_ts = clock.period_start("arrived_at", clock.MINUTE).alias("minute_ts")
    return _run_to_completion(
        _subscribe(spark, data_dir).select("message_id", "arrived_at", minute_ts)
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level members of each JSON object payload as strings."""
    return messages.members(Inputs(spark, data_dir).table("traffic_messages")).select(
        "message_id", "member", "value"
    )


def extract_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's monitor ID and speed, with a rejection reason if the reading is invalid."""
    validated = messages.validate_messages(
        Inputs(spark, data_dir).table("traffic_messages")
    )
    return validated.select("message_id", "monitor_id", "speed", "reason")


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream into readings in micro-batches."""
    return _run_to_completion(messages.decode(_subscribe(spark, data_dir)))


def bucket_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic into a speed sum and vehicle count per monitor and minute, in a single batch."""
    return buckets.from_readings(Inputs(spark, data_dir).readings, "arrived_at")


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's finalized buckets: those that ended at least two minutes before the latest reading."""
    out = new_output_path(spark, "closing")
    finalized = MinuteStore(spark, f"{out}/closed")
    late = ingest.LateReadings(spark, f"{out}/late")
    schedule = Schedule(f"{out}/checkpoint", catch_up=True)
    await_queries(
        ingest.start_bucket_finalization(
            _subscribe(spark, data_dir), finalized, late, schedule
        )
    )
    return finalized.read()


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading to its key and field in the minute store."""
    address = cells.encode_minute_address("monitor_id", "arrived_at")
    return Inputs(spark, data_dir).readings.select("message_id", *address)


def pack_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the totals of each of the topic's buckets as a minute store value."""
    return bucket_sum_count(spark, data_dir).select(
        *buckets.KEY, cells.encode_minute_value(*buckets.TOTAL_COLUMNS)
    )


def _import_minute_store(data: Inputs) -> MinuteStore:
    store = MinuteStore(data.spark, new_output_path(data.spark, "minutes"))
    maintain.import_minutes(data.table("minute_store"), store)
    return store


def bucket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the buckets of the uploaded readings into the minute store and return its contents."""
    data = Inputs(spark, data_dir)
    uploads = messages.accepted_uploads(data.table("vehicle_readings"))
    return _import_minute_store(data).merge(buckets.from_readings(uploads, "passed_at"))


# Training


def bucket_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day's buckets for all listed monitors from the typed store, without scanning other days."""
    data = Inputs(spark, data_dir)
    store = _import_minute_store(data)
    latest = store.latest_minute()
    day = Span(latest and latest.replace(hour=0, minute=0), latest)
    return store.buckets(
        day,
        wanted=relations.get_target_monitor_pairs(data.relations).select("monitor_id"),
    ).drop("mean_speed")


def unpack_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all well-formed minute store writes into numeric totals, including overwritten and empty ones."""
    return logs.parse_minute_writes(
        Inputs(spark, data_dir).table("minute_store")
    ).filter(col("vehicle_count").isNotNull())


def nonempty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current buckets with at least one vehicle."""
    return Inputs(spark, data_dir).buckets.drop("mean_speed")


def mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed of each bucket."""
    return Inputs(spark, data_dir).buckets.drop(*buckets.TOTAL_COLUMNS)


def speed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's speed class, which is used as the sample label."""
    return buckets.classify(Inputs(spark, data_dir).buckets).select(
        *buckets.KEY, "speed_class"
    )


def select_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets eligible for training."""
    return relations.trainable(Inputs(spark, data_dir).relations)


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each target's neighbor list into one row per entry."""
    return relations.explode_neighbors(Inputs(spark, data_dir).relations).drop(
        "n_entries"
    )


def neighbor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each neighbor list entry to its monitor's speed time series."""
    joined = expand_neighbors(spark, data_dir).join(
        mean_speed(spark, data_dir), "monitor_id"
    )
    return joined.select("target_id", "pos", "monitor_id", "minute_ts", "mean_speed")


def lookback_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and minute of every candidate sample for a training run at the latest minute."""
    span = train.label_span(Inputs(spark, data_dir).minutes.latest_minute())
    minutes = sequence(
        clock.timestamp_literal(span.first),
        clock.timestamp_literal(span.last),
        expr("INTERVAL 1 MINUTE"),
    )
    return select_targets(spark, data_dir).select(
        "target_id", explode(minutes).alias("minute_ts")
    )


def lag_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same monitor's speeds exactly three, two and one minutes before each bucket."""
    lagged = series.add_offset_speeds(
        mean_speed(spark, data_dir), speed_lag3=-3, speed_lag2=-2, speed_lag1=-1
    )
    return lagged.drop("mean_speed")


def lead_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same monitor's speed exactly one minute after each bucket."""
    return series.add_offset_speeds(mean_speed(spark, data_dir), speed_lead1=1).drop(
        "mean_speed"
    )


def _last_hour_samples(data: Inputs) -> DataFrame:
    return train.load_latest_samples(data.minutes, data.relations)


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lookback minutes in which the target itself measured a speed to label the sample with."""
    data = Inputs(spark, data_dir)
    return train.load_latest_labels(data.minutes, data.relations).select(
        "target_id", "minute_ts", "speed"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment of each sample in a training run."""
    data = Inputs(spark, data_dir)
    return train.load_latest_labels(data.minutes, data.relations).drop("speed")


def fit_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's fitted weights and training log-loss, before evaluation and the accuracy gate."""
    train_samples = _last_hour_samples(Inputs(spark, data_dir)).filter(
        col("side") == "train"
    )
    return fitting.fit_classifiers(
        train_samples, ["target_id"], at_most=STANDARD.label_minutes
    ).drop("converged")


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a training run's test set with the currently served models."""
    data = Inputs(spark, data_dir)
    test_samples = _last_hour_samples(data).filter(col("side") == "test")
    with_models = test_samples.join(
        models.filter_usable_targets(data.served_targets), "target_id"
    )
    return with_models.select(
        "target_id", "minute_ts", "label", scoring.predicted_class().alias("prediction")
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test accuracy of the currently served models, as a baseline for newly trained ones."""
    is_correct = (col("prediction") == col("label")).cast("double")
    return (
        score(spark, data_dir)
        .groupBy("target_id")
        .agg(count("*").alias("n_test"), avg(is_correct).alias("accuracy"))
    )


def metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the served models' test accuracies to a metrics table, with a row for every target."""
    all_targets = Inputs(spark, data_dir).relations.select("target_id")
    metrics = all_targets.join(accuracy(spark, data_dir), "target_id", "left").fillna(
        0, ["n_test"]
    )
    return SnapshotTable(spark, new_output_path(spark, "metrics")).replace(metrics)


def accuracy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each trained model passes the accuracy gate."""
    accepted = scoring.passes_gate(col("accuracy")).alias("accepted")
    return (
        Inputs(spark, data_dir)
        .table("trained_models")
        .select("model_id", "target_id", "accuracy", accepted)
    )


def model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version under which each trained model is saved if accepted."""
    return (
        Inputs(spark, data_dir)
        .table("trained_models")
        .select("model_id", scoring.model_version().alias("version"))
    )


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the accepted models to a registry and read them back."""
    registry = ModelRegistry(spark, new_output_path(spark, "registry"))
    registry.save(Inputs(spark, data_dir).table("trained_models"))
    return registry.models.read().drop("neighbors", "recipe")


def _build_registry(data: Inputs) -> ModelRegistry:
    registry = ModelRegistry(data.spark, new_output_path(data.spark, "registry"))
    registry.publish(data.table("trained_models"))
    return registry


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trained models and return the registry's current model pointers."""
    return (
        _build_registry(Inputs(spark, data_dir))
        .current()
        .select("target_id", "version", "model_id")
    )


# Forecasting


def parse_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw time string and parsed timestamp."""
    requests = Inputs(spark, data_dir).table("forecast_requests")
    return requests.select(
        "request_id",
        "request_time",
        clock.parse_minute(col("request_time")).alias("forecast_ts"),
    )


def shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged minutes that each requested forecast uses for its features."""
    requested = Inputs(spark, data_dir).asked_minutes
    lagged = requested.withColumn(
        "lag_minutes", explode(sequence(lit(STANDARD.lags), lit(1)))
    )
    return lagged.withColumn(
        "minute_ts", clock.shift_minutes("forecast_ts", -col("lag_minutes"))
    )


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor, minute and speed (null if missing) for each feature slot of each requested forecast."""
    data = Inputs(spark, data_dir)
    slots = shift_time(spark, data_dir).join(
        relations.build_feature_slots(data.relations), ["target_id", "lag_minutes"]
    )
    with_speeds = slots.join(data.asked_buckets, buckets.KEY, "left")
    return with_speeds.select(*forecasts.KEY, "slot", *buckets.KEY, "mean_speed")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds in the feature slots, showing the training and serving fill values side by side."""
    return request_history(spark, data_dir).select(
        *forecasts.KEY,
        "slot",
        coalesce("mean_speed", lit(STANDARD.train_fill)).alias("in_training"),
        coalesce("mean_speed", lit(STANDARD.serve_fill)).alias("in_serving"),
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving feature vector for every target and minute with any feature data in the store."""
    data = Inputs(spark, data_dir)
    buckets_df = checkpointed(data.buckets)
    return forecasts.serving_vectors(
        forecasts.affected_masks(buckets_df, data.relations), buckets_df, data.relations
    )


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured target's current model, if any, and whether it is usable."""
    usable = col("weights").isNotNull().alias("usable")
    return Inputs(spark, data_dir).served_targets.select(
        "target_id", "model_id", usable
    )


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the models that the registry currently points to."""
    return (
        _build_registry(Inputs(spark, data_dir)).current().drop("neighbors", "recipe")
    )


def congestion_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each well-formed forecast store write predicts free-flowing traffic."""
    writes = logs.parse_forecast_writes(Inputs(spark, data_dir).table("forecast_store"))
    prediction = col("prediction")
    return writes.filter(prediction.isNotNull()).withColumn(
        "free_flowing", speeds.is_free_flowing(prediction)
    )


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import existing forecasts into a typed store, upsert the next minute's forecasts and return its contents."""
    data = Inputs(spark, data_dir)
    store = ForecastStore(spark, new_output_path(spark, "forecasts"))
    store.upsert(logs.stored_forecasts(data.table("forecast_store")))
    forecast.forecast_minute(data.minutes, data.relations, data.current_models, store)
    return store.read().drop("n_missing")
