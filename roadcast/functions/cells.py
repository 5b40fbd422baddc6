"""Encoding, parsing and validation for the two key-value layouts.

Minutes:    key ``yyyyMMdd_<monitor>``, field ``HHmm``,     value ``<sum of speeds>_<vehicles>``
Forecasts:  key ``yyyy-MM-dd HH:mm``,   field ``<target>``, value ``<class>.0``

The parsers read the columns ``store_key``, ``store_field`` and ``store_value``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    dayofmonth,
    floor,
    lit,
    substr,
    substring_index,
    when,
)

from roadcast.functions import clock

# Patterns for well-formed cells. The key's eight-digit date is validated separately by parsing it.
MINUTE_KEY_PATTERN = r"(?s)\A[0-9]{8}_."
MINUTE_FIELD_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]\z"
MINUTE_VALUE_PATTERN = r"\A[0-9]{1,12}_[0-9]{1,12}\z"
FORECAST_VALUE_PATTERN = r"\A[0-6]\.0\z"
# Keys written with an incorrect date format: a five-digit year, the hour and the day of the month.
MONTHLESS_KEY_PATTERN = r"(?s)\A[0-9]{9}_."


def encode_minute_address(monitor_id: str, ts: str) -> list[Column]:
    """Encode a monitor ID and timestamp as the key and field of a minute cell."""
    return [
        concat(clock.format_yyyymmdd(ts), lit("_"), monitor_id).alias("store_key"),
        clock.format_hhmm(ts).alias("store_field"),
    ]


def encode_minute_value(speed_sum: str, vehicle_count: str) -> Column:
    return concat_ws("_", speed_sum, vehicle_count).alias("store_value")


def encode_forecast_cell(
    target_id: str, forecast_ts: str, prediction: str
) -> list[Column]:
    """Encode a forecast as key, field and value columns."""
    return [
        clock.format_minute(forecast_ts).alias("store_key"),
        col(target_id).alias("store_field"),
        concat(col(prediction).cast("string"), lit(".0")).alias("store_value"),
    ]


def has_minute_address() -> Column:
    """Check that the key and field match the formats ``parse_cell_monitor`` and ``parse_cell_minute`` expect."""
    return col("store_key").rlike(MINUTE_KEY_PATTERN) & col("store_field").rlike(
        MINUTE_FIELD_PATTERN
    )


def parse_cell_monitor() -> Column:
    return substr("store_key", lit(10))


def parse_cell_minute() -> Column:
    """The minute that key and field name; null if the date does not exist."""
    hhmm = col("store_field").try_cast("int")
    return clock.make_minute(_parse_key_date(), floor(hhmm / 100), hhmm % 100)


def period_pushdown_filter(start: datetime | None, end: datetime | None) -> Column:
    """Match a superset of the minute cells in a time range, using only string comparisons for predicate pushdown."""
    key = col("store_key")
    field = col("store_field")
    condition = lit(True)
    if start:
        lower_key, upper_key, hhmm = _address_bounds(start)
        condition &= (key >= lower_key) & ((key >= upper_key) | (field >= hhmm))
    if end:
        lower_key, upper_key, hhmm = _address_bounds(end)
        condition &= (key < upper_key) & ((key < lower_key) | (field <= hhmm))
    return condition


def parse_cell_totals() -> tuple[Column, Column]:
    """Parse the speed sum and vehicle count from the value. The count is null for a malformed value."""
    value = col("store_value")
    speed_sum, vehicle_count = (
        substring_index(value, "_", index).try_cast("bigint") for index in (1, -1)
    )
    return speed_sum, when(value.rlike(MINUTE_VALUE_PATTERN), vehicle_count)


def minute_cell_reject_reason() -> Column:
    """Return the reason for a minute cell's first validation failure, or null if the cell is valid."""
    _, vehicle_count = parse_cell_totals()
    return (
        when(
            ~col("store_key").rlike(MINUTE_KEY_PATTERN) | _parse_key_date().isNull(),
            "bad_key",
        )
        .when(~col("store_field").rlike(MINUTE_FIELD_PATTERN), "bad_field")
        .when(vehicle_count.isNull(), "bad_value")
        .when(vehicle_count == 0, "empty")
    )


def parse_cell_prediction() -> Column:
    """Parse the predicted class from a forecast cell; null for a malformed value."""
    value = col("store_value")
    return when(value.rlike(FORECAST_VALUE_PATTERN), value.substr(1, 1).try_cast("int"))


def repaired_key() -> Column:
    """Repair a key that is missing its month; null if it is inconsistent with ``written_at`` or the field.

    A minute bucket is written on the same day or early the next day, so the month can be inferred from ``written_at``.
    """
    key = col("store_key")
    year = key.substr(1, 5).try_cast("int")
    hour = key.substr(6, 2)
    day_of_month = key.substr(8, 2).try_cast("int")

    def format_matching_date(ts: Column) -> Column:
        date = clock.utc_date(ts)
        return when(
            (F.year(date) == year) & (dayofmonth(date) == day_of_month),
            clock.format_yyyymmdd(ts),
        )

    written_at = col("written_at")
    day = coalesce(
        format_matching_date(written_at),
        format_matching_date(
            clock.shift_minutes(written_at, -clock.DAY // clock.MINUTE)
        ),
    )
    is_repairable = key.rlike(MONTHLESS_KEY_PATTERN) & col("store_field").startswith(
        hour
    )
    return when(is_repairable, concat(day, substr(key, lit(10))))


def _parse_key_date() -> Column:
    return clock.date_from_number(col("store_key").substr(1, 8).try_cast("int"))


def _address_bounds(dt: datetime) -> tuple[str, str, str]:
    """Return the lexicographic lower and upper key bounds for the UTC day of ``dt``, and its ``HHmm`` field."""
    dt = clock.as_utc(dt)
    day = int(f"{dt:%Y%m%d}")
    return f"{day:08d}", f"{day + 1:08d}", f"{dt:%H%M}"
