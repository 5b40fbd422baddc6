"""Store maintenance jobs: import, export, backfill and key repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from roadcast.operators import buckets, logs, messages
from roadcast.sources.registry import ModelRegistry
from roadcast.sources.stores import ForecastStore, MinuteStore
from roadcast.sources.tables import SnapshotTable


def import_minutes(log: DataFrame, store: MinuteStore) -> None:
    """Upsert minute buckets from a key-value write log into the typed store."""
    store.upsert(logs.minute_buckets(log))


def import_forecasts(
    log: DataFrame, store: ForecastStore, quarantine: SnapshotTable
) -> None:
    """Upsert forecasts from a key-value write log into the typed store, and quarantine invalid cells."""
    quarantine.replace(logs.find_invalid_forecast_cells(log))
    store.upsert(logs.stored_forecasts(log))


def export_cells(
    minute_store: MinuteStore,
    forecast_store: ForecastStore,
    registry: ModelRegistry,
    output_table: SnapshotTable,
) -> DataFrame:
    """Write the buckets, forecasts and model pointers as one snapshot of key-value cells, tagged by ``kind``."""
    cells_by_kind = {
        "minute": minute_store.cells(),
        "forecast": logs.forecasts_as_cells(
            forecast_store.read().filter(col("prediction").isNotNull())
        ),
        "model": registry.current().select(lit("model"), "target_id", "version"),
    }
    tagged_cells = (
        df.select(lit(kind).alias("kind"), "*") for kind, df in cells_by_kind.items()
    )
    return output_table.replace(reduce(DataFrame.union, tagged_cells))


def backfill(
    topic_messages: DataFrame, store: MinuteStore, quarantine: SnapshotTable
) -> DataFrame:
    """Recompute minute buckets from messages and merge them in. Returns the store's rows with their ``action``."""
    quarantine.replace(messages.rejected(topic_messages))
    return store.merge(
        buckets.from_readings(messages.decode(topic_messages), "arrived_at")
    )


def repair_keys(
    log: DataFrame, repaired_log: SnapshotTable, unrepairable: SnapshotTable
) -> DataFrame:
    """Copy a full minute log, repairing keys that lack a month. Failed repairs are also written to ``unrepairable``.

    Returns the writes whose keys lacked a month, with their ``repaired_key``.
    """
    with_repairs = logs.with_repaired_keys(log)
    unrepairable.replace(
        with_repairs.filter(col("monthless") & col("repaired_key").isNull()).select(
            *log.columns
        )
    )
    corrected = with_repairs.withColumn(
        "store_key", coalesce("repaired_key", "store_key")
    )
    repaired_log.replace(corrected.select(*log.columns))
    return with_repairs.filter("monthless").select(
        "write_id", *logs.CELL_KEY, "store_value", "repaired_key"
    )
