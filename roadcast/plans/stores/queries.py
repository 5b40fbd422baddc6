"""Queries that import, export, repair and validate the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs import maintain
from roadcast.operators import buckets, logs, messages
from roadcast.runtime import new_output_path
from roadcast.sources.inputs import Inputs
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable


def import_minute_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key-value minute store into a typed bucket table partitioned by day."""
    store = MinuteStore(spark, new_output_path(spark, "minutes"))
    maintain.import_minutes(Inputs(spark, data_dir).table("minute_store"), store)
    return store.buckets()


def backfill_minute_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic in one batch and overwrite the matching minutes in the store."""
    data = Inputs(spark, data_dir)
    out = new_output_path(spark, "backfill")
    store = MinuteStore(spark, f"{out}/minutes")
    maintain.import_minutes(data.table("minute_store"), store)
    return maintain.backfill(
        data.table("traffic_messages"), store, SnapshotTable(spark, f"{out}/quarantine")
    )


def quarantine_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine minute store cells that do not yield a valid bucket, with the rejection reason."""
    quarantine = SnapshotTable(spark, new_output_path(spark, "quarantine"))
    return quarantine.replace(
        logs.find_invalid_minute_cells(Inputs(spark, data_dir).table("minute_store"))
    )


def repair_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover writes that readers cannot find because a faulty date pattern omitted the month from their keys."""
    out = new_output_path(spark, "repair")
    log = Inputs(spark, data_dir).table("minute_store")
    return maintain.repair_keys(
        log,
        SnapshotTable(spark, f"{out}/log"),
        SnapshotTable(spark, f"{out}/unrepairable"),
    )


def compact_minute_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the minute log with only the latest write per cell. Readers see the same values."""
    compacted = SnapshotTable(spark, new_output_path(spark, "compacted"))
    return compacted.replace(
        logs.latest_cells(Inputs(spark, data_dir).table("minute_store"))
    )


def export_reading_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the uploaded readings into event-time minute buckets and export them as key-value cells."""
    readings = messages.accepted_uploads(
        Inputs(spark, data_dir).table("vehicle_readings")
    )
    exported = SnapshotTable(spark, new_output_path(spark, "cells"))
    return exported.replace(
        buckets.as_cells(buckets.from_readings(readings, "passed_at"))
    )


def export_key_value_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load minutes, forecasts and models into typed stores and export them as one snapshot of key-value cells."""
    data = Inputs(spark, data_dir)
    out = new_output_path(spark, "export")
    minutes = MinuteStore(spark, f"{out}/minutes")
    forecasts = ForecastStore(spark, f"{out}/forecasts")
    registry = ModelRegistry(spark, f"{out}/registry")
    maintain.import_minutes(data.table("minute_store"), minutes)
    maintain.import_forecasts(
        data.table("forecast_store"),
        forecasts,
        SnapshotTable(spark, f"{out}/quarantine"),
    )
    registry.publish(data.table("trained_models"))
    return maintain.export_cells(
        minutes, forecasts, registry, SnapshotTable(spark, f"{out}/cells")
    )


def import_forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key-value forecast store into a typed table of predicted classes and free-flow flags."""
    out = new_output_path(spark, "import")
    store = ForecastStore(spark, f"{out}/forecasts")
    log = Inputs(spark, data_dir).table("forecast_store")
    maintain.import_forecasts(log, store, SnapshotTable(spark, f"{out}/quarantine"))
    return store.read().drop("n_missing", "model_id")
