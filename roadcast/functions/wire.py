"""The wire format: one JSON object per vehicle, such as ``{"monitor_id":"0012","speed":"058"}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    lpad,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)

# Minimum zero-padded widths for monitor IDs and speeds.
MONITOR_DIGITS = 4
SPEED_DIGITS = 3

# Matches the output of encode_payload for any ordinary speed. A matching payload is always valid.
CANONICAL_PAYLOAD_PATTERN = r'\A\{"monitor_id":"[0-9]+","speed":"[0-9]{1,9}"\}\z'
# The JSON parser drops the sign of the number -0, which would let a signed speed pass validation.
NEGATIVE_ZERO_SPEED_PATTERN = r'("speed"\s*:\s*)-0(?=[\s,}])'


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad a non-negative number with zeros to ``width`` digits, without truncating longer numbers."""
    text = number.cast("string")
    return when(number < 10**width, lpad(text, width, "0")).otherwise(text)


def encode_payload(monitor_id: Column, speed: Column) -> Column:
    """Serialize one vehicle reading as a JSON payload."""
    return to_json(
        struct(
            monitor_id.alias("monitor_id"), zero_pad(speed, SPEED_DIGITS).alias("speed")
        )
    )


def parse_payload_fields(payload: Column) -> Column:
    """Parse all top-level fields into a string map; null unless the payload is a complete JSON object."""
    return from_json(payload, "map<string,string>")


def parse_reading_fields(payload: Column) -> Column:
    """Parse ``monitor_id`` and ``speed`` into a struct of strings, capturing corrupt records in ``malformed``.

    A malformed payload may still yield the fields parsed before the error. A blank payload returns null.

    Nearly all payloads are canonical and take a fast path that splits on quotes, which is much cheaper than setting up
    a JSON parser. The rest fall back to ``from_json``.
    """
    fast_path = struct(
        substring_index(substring_index(payload, '"', 4), '"', -1).alias("monitor_id"),
        substring_index(substring_index(payload, '"', -2), '"', 1).alias("speed"),
        lit(None).cast("string").alias("malformed"),
    )
    sign_preserved = regexp_replace(payload, NEGATIVE_ZERO_SPEED_PATTERN, '$1"-0"')
    options = {"columnNameOfCorruptRecord": "malformed"}
    parsed = from_json(
        sign_preserved, "monitor_id string, speed string, malformed string", options
    )
    return when(payload.rlike(CANONICAL_PAYLOAD_PATTERN), fast_path).otherwise(parsed)


def parse_speed(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer; null for overflow, signs, decimals, blanks and any other input."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
