"""Parse and deduplicate the write logs of the key-value stores.

A cell is identified by a key and a field. Last write wins: only the write with the highest ``write_id`` is visible,
even if it is invalid. Deduplication uses aggregation, so frequently overwritten cells need no extra memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, max_by, unix_micros, when

from roadcast.functions import cells, clock, speeds
from roadcast.operators import buckets
from roadcast.runtime import repartition_by_input_size

CELL_KEY = ["store_key", "store_field"]


def last_write(*columns: str) -> list[Column]:
    """Return aggregate expressions for the highest ``write_id`` and that write's values of ``columns``."""
    return [
        F.max("write_id").alias("write_id"),
        *(max_by(column, "write_id").alias(column) for column in columns),
    ]


def latest_cells(log: DataFrame) -> DataFrame:
    """Return the latest write and total write count for each cell, without validation."""
    return log.groupBy(*CELL_KEY).agg(
        *last_write("written_at", "store_value"), count("*").alias("n_writes")
    )


def with_minute_ts(log: DataFrame) -> DataFrame:
    """Add ``minute_ts``, keeping only rows whose key and field identify a valid monitor and minute."""
    parsed = log.filter(cells.has_minute_address()).withColumn(
        "minute_ts", cells.parse_cell_minute()
    )
    # The explode blocks predicate pushdown, which would otherwise make each filter parse the key again.
    return parsed.withColumn("minute_ts", explode(array("minute_ts"))).filter(
        col("minute_ts").isNotNull()
    )


def written_days(log: DataFrame) -> DataFrame:
    """Return the start of day and last written minute for each valid date in the keys, in epoch microseconds.

    Rows are grouped by date string first, so only one row per day is parsed.
    """
    day = col("store_key").substr(1, 8).alias("store_key")
    last_field = F.max(col("store_field").try_cast("int")).alias("store_field")
    days = log.filter(cells.has_minute_address()).groupBy(day).agg(last_field)
    last_minute = cells.parse_cell_minute()
    return days.select(
        unix_micros(clock.period_start(last_minute, clock.DAY)),
        unix_micros(last_minute),
    ).dropna()


def parse_minute_writes(log: DataFrame) -> DataFrame:
    """Parse writes with a valid monitor and minute into typed columns. Invalid values get a null ``vehicle_count``."""
    speed_sum, vehicle_count = cells.parse_cell_totals()
    parsed_columns = {
        "monitor_id": cells.parse_cell_monitor(),
        "speed_sum": speed_sum,
        "vehicle_count": vehicle_count,
    }
    return (
        with_minute_ts(log)
        .withColumns(parsed_columns)
        .select(*buckets.KEY, *buckets.TOTAL_COLUMNS, "write_id")
    )


def minute_buckets(
    log: DataFrame, monitor_filter: DataFrame | None = None
) -> DataFrame:
    """Build buckets from the latest writes in a minute log, optionally restricted by ``buckets.filter_monitors``.

    Parsing strings to numbers first lets Spark deduplicate with a hash aggregate instead of a sort aggregate.
    Duplicates are rare, so map-side aggregation would buffer a task's entire input and barely reduce the shuffle.
    """
    writes = repartition_by_input_size(
        buckets.filter_monitors(parse_minute_writes(log), monitor_filter), *buckets.KEY
    )
    return buckets.with_mean_speed(
        writes.groupBy(*buckets.KEY).agg(*last_write(*buckets.TOTAL_COLUMNS))
    )


def find_invalid_address_writes(log: DataFrame) -> DataFrame:
    """Return the writes that ``parse_minute_writes`` filters out, with a rejection ``reason``."""
    return log.withColumn("reason", cells.minute_cell_reject_reason()).filter(
        col("reason").isin("bad_key", "bad_field")
    )


def find_invalid_minute_cells(log: DataFrame) -> DataFrame:
    """Return the cells whose latest write is not a valid bucket, with a rejection ``reason``.

    Nearly all cells are valid, so only those with at least one invalid write are deduplicated.
    """
    reason = cells.minute_cell_reject_reason()
    candidate_keys = log.filter(reason.isNotNull()).select(*CELL_KEY).distinct()
    latest_writes = latest_cells(log.join(candidate_keys, CELL_KEY, "left_semi"))
    return latest_writes.select(
        *CELL_KEY, "write_id", "store_value", reason.alias("reason")
    ).filter(col("reason").isNotNull())


def with_repaired_keys(log: DataFrame) -> DataFrame:
    """Add a ``monthless`` flag for keys missing the month, and the ``repaired_key`` where it can be inferred."""
    is_monthless = col("store_key").rlike(cells.MONTHLESS_KEY_PATTERN)
    return log.withColumns(
        {"monthless": is_monthless, "repaired_key": cells.repaired_key()}
    )


def parse_forecast_writes(log: DataFrame) -> DataFrame:
    """Parse writes with a valid minute key into typed columns. Invalid values get a null ``prediction``."""
    return log.select(
        col("store_field").alias("target_id"),
        clock.parse_minute(col("store_key")).alias("forecast_ts"),
        cells.parse_cell_prediction().alias("prediction"),
        "write_id",
    ).filter(col("forecast_ts").isNotNull())


def stored_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest forecast for each target and minute, if it is valid, with a ``free_flowing`` flag."""
    latest_writes = (
        parse_forecast_writes(log)
        .groupBy("target_id", "forecast_ts")
        .agg(*last_write("prediction"))
    )
    forecasts = latest_writes.filter(col("prediction").isNotNull()).drop("write_id")
    return forecasts.withColumn(
        "free_flowing", speeds.is_free_flowing(col("prediction"))
    )


def find_invalid_forecast_cells(log: DataFrame) -> DataFrame:
    """Return the cells whose latest write is not a valid forecast, with a rejection ``reason``."""
    bad_key = clock.parse_minute(col("store_key")).isNull()
    bad_value = cells.parse_cell_prediction().isNull()
    reason = when(bad_key, "bad_key").when(bad_value, "bad_value")
    validated = latest_cells(log).select(
        *CELL_KEY, "write_id", "store_value", reason.alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def forecasts_as_cells(forecasts: DataFrame) -> DataFrame:
    """Encode forecasts in the key-value format, which cannot represent null predictions."""
    return forecasts.select(
        *cells.encode_forecast_cell("target_id", "forecast_ts", "prediction")
    )
