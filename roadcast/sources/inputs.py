"""Input tables and their schemas. Timestamps are UTC instants, and IDs are strings compared by exact match."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import features, forecasts, messages, models
from roadcast.recipe import STANDARD
from roadcast.sources import files
from roadcast.sources.stores import MinuteLog, read_buckets_for_hours

MESSAGE_SCHEMA = "message_id bigint, producer_id bigint, sent_at timestamp, arrived_at timestamp, payload string"
WRITE_LOG_SCHEMA = "write_id bigint, written_at timestamp, store_key string, store_field string, store_value string"

SCHEMAS = {
    "traffic_messages": MESSAGE_SCHEMA,
    "vehicle_readings": "reading_id bigint, monitor_no bigint, speed int, passed_at timestamp",
    "minute_store": WRITE_LOG_SCHEMA,
    "monitor_relations": "target_id string, neighbors array<string>",
    "trained_models": "model_id bigint, target_id string, trained_at timestamp, accuracy double, weights array<double>",
    "forecast_requests": "request_id bigint, target_id string, request_time string",
    "forecast_store": WRITE_LOG_SCHEMA,
    "monitor_sites": "monitor_id string, road_id bigint, direction string, position_km double, speed_limit int",
    "minute_history": WRITE_LOG_SCHEMA,
}


def read_table(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read a Parquet table using the schema ``SCHEMAS[kind]``."""
    return spark.read.schema(SCHEMAS[kind]).parquet(path)


def stream_table(
    spark: SparkSession, kind: str, path: str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_single_file(spark, path):
        # The file stream source rejects a file path, but accepts a glob that matches only that file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return spark.readStream.schema(SCHEMAS[kind]).options(**options).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Access to the input tables, stored as ``<folder>/<name>.parquet``, and to commonly used derived views."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, name, self.path(name))

    @property
    def relations(self) -> DataFrame:
        return self.table("monitor_relations")

    @property
    def readings(self) -> DataFrame:
        """Readings decoded from the valid messages."""
        return messages.decode(self.table("traffic_messages"))

    @property
    def asked_minutes(self) -> DataFrame:
        return forecasts.asked_minutes(self.table("forecast_requests"), self.relations)

    @property
    def minutes(self) -> MinuteLog:
        return MinuteLog(self.table("minute_store"))

    @property
    def history(self) -> MinuteLog:
        """Historical minute buckets from previous weeks."""
        return MinuteLog(self.table("minute_history"))

    @property
    def buckets(self) -> DataFrame:
        """All buckets in the minute store, with their mean speeds."""
        return self.minutes.buckets()

    @property
    def asked_buckets(self) -> DataFrame:
        """Buckets for the monitors and hours required by the forecast requests."""
        masks = forecasts.build_request_masks(self.asked_minutes)
        return read_buckets_for_hours(
            self.minutes,
            forecasts.required_monitor_hours(masks, self.relations, STANDARD.lags),
        )

    @property
    def sample_grids(self) -> DataFrame:
        return features.sample_grids(self.buckets, self.relations)

    @property
    def current_models(self) -> DataFrame:
        return models.current(self.table("trained_models"))

    @property
    def served_targets(self) -> DataFrame:
        return models.served_targets(self.relations, self.current_models)
