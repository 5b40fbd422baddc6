"""UTC date and time helpers.

All calculations use epoch seconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    inline,
    lit,
    lpad,
    pmod,
    replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_HOUR = HOUR // MINUTE

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# yyyy-MM-dd HH:mm in ASCII digits. \z is used because $ would also accept a trailing newline.
MINUTE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    if dt is None:
        return lit(None).cast("timestamp")
    return timestamp_micros(lit(to_epoch_micros(dt)))


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor(unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return timestamp_seconds(period_number(ts, period_seconds) * period_seconds)


def enclosing_periods(ts: Column | str, grains: Mapping[str, int]) -> Column:
    """Explode ``ts`` into one (``grain``, ``period_start``) row per time grain."""
    periods = [
        struct(lit(grain), period_start(ts, period_seconds))
        for grain, period_seconds in grains.items()
    ]
    return inline(array(*periods)).alias("grain", "period_start")


def shift_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """Add ``minutes`` to ``ts``, truncating to whole seconds."""
    return timestamp_seconds(unix_seconds(ts) + minutes * MINUTE)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``."""
    return period_number(end, MINUTE) - period_number(start, MINUTE)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    return pmod(period_number(ts, HOUR), lit(DAY // HOUR)).cast("int")


def minute_of_hour(ts: Column | str) -> Column:
    return pmod(period_number(ts, MINUTE), lit(MINUTES_PER_HOUR)).cast("int")


def format_yyyymmdd(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMdd``."""
    return replace(utc_date(ts).cast("string"), lit("-"))


def format_hhmm(ts: Column | str) -> Column:
    """Format ``ts`` as ``HHmm``."""
    return concat(pad_two_digits(hour_of_day(ts)), pad_two_digits(minute_of_hour(ts)))


def second_digits(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmmss``."""
    return concat(
        format_yyyymmdd(ts),
        format_hhmm(ts),
        pad_two_digits(pmod(unix_seconds(ts), lit(MINUTE))),
    )


def format_minute(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm``."""
    hour = pad_two_digits(hour_of_day(ts))
    minute = pad_two_digits(minute_of_hour(ts))
    return concat(utc_date(ts).cast("string"), lit(" "), hour, lit(":"), minute)


def parse_minute(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm``, without trimming or rollover; null for invalid input."""
    hour = text.substr(12, 2).try_cast("int")
    minute = text.substr(15, 2).try_cast("int")
    return when(
        text.rlike(MINUTE_TIMESTAMP_PATTERN),
        make_minute(text.substr(1, 10).try_cast("date"), hour, minute),
    )


def date_from_number(number: Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date; null if invalid. Much cheaper than parsing a string."""
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    date = date_add(
        add_months(lit(EPOCH.date()), (year - EPOCH.year) * 12 + month - 1), day - 1
    )
    return when((year > 0) & (F.month(date) == month), date)


def make_minute(date: Column, hour: Column, minute: Column) -> Column:
    """Build a timestamp from a UTC date, hour and minute."""
    return timestamp_seconds(
        unix_date(date).cast("bigint") * DAY + hour * HOUR + minute * MINUTE
    )


def pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
